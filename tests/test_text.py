"""Sentiment, word counts, splits and classifiers on small made-up feedback."""

import pytest
from pyspark.sql import functions as F

from tabsight.operators import  text
from tabsight.operators.labels import current_labels

FB_SCHEMA = ("feedback_id BIGINT, upload_id BIGINT, line_no BIGINT, submitted_at TIMESTAMP_NTZ, content STRING, "
             "rating BIGINT, price DOUBLE, product STRING, channel STRING")


def lexicon(spark):
    return spark.createDataFrame([("good", 1), ("great", 1), ("bad", -1), ("awful", -1)], "term STRING, polarity INT")


def feedback(spark, texts, upload_id=1, start=0, **extra):
    rows = []
    for i, t in enumerate(texts):
        rows.append((start + i, upload_id, i + 1, None, t, extra.get("rating", [None] * len(texts))[i],
                     extra.get("price", [None] * len(texts))[i], extra.get("product", [None] * len(texts))[i],
                     extra.get("channel", [None] * len(texts))[i]))
    return spark.createDataFrame(rows, FB_SCHEMA)


def test_lexicon_scoring(spark):
    # Made-up review texts.
    texts = ["Good, GREAT stuff", "bad badge", "awful\x00awful good", "", "   ", None, "badge", "nothing here"]
    got = {r.feedback_id: r for r in text.score_sentiment(feedback(spark, texts), lexicon(spark)).collect()}
    assert (got[0].sentiment, got[0].net) == ("POSITIVE", 2)
    assert (got[1].sentiment, got[1].net) == ("NEGATIVE", -1)
    assert (got[2].sentiment, got[2].net) == ("NEGATIVE", -1)
    assert all(got[i].sentiment == "NEUTRAL" and got[i].confidence is None for i in (3, 4, 5))
    assert (got[6].sentiment, got[6].net, got[6].confidence) == ("POSITIVE", 0, 0.5)
    assert got[0].confidence == pytest.approx(1 / (1 + 2.718281828459045 ** -2))


def test_rates_count_neutral_in_denominator(spark):
    fb = feedback(spark, ["good", "bad", "", "good good"])
    r = text.sentiment_rates(fb, lexicon(spark)).collect()[0]
    assert (r.n_rows, r.positive_pct, r.negative_pct) == (4, 50.0, 25.0)


def test_word_frequency_brute_force(spark):
    texts = ["The  cat\tSAT", "the cat.", None, "", "  ", "cat cat the", "The  cat\tSAT"]
    got = {r.word: r["count"] for r in text.word_frequency(feedback(spark, texts)).collect()}
    expected = {}
    for t in texts:
        if t and t.strip():
            for w in " ".join(t.split()).lower().split(" "):
                expected[w] = expected.get(w, 0) + 1
    assert got == expected


def test_average_text_length(spark):
    r = text.average_text_length(feedback(spark, ["ab  c", "   ", None, "", "é"])).collect()[0]
    assert (r.n_texts, r.avg_length) == (3, (4 + 0 + 1) // 3)


def test_channel_and_product_rollups(spark):
    fb = feedback(spark, ["good", "bad", "good", "x"], channel=["Web ", "web", None, "APP"],
                  product=[" Mug", "Mug", None, "  "], rating=[5, 6, 1, 3])
    ch = {r.channel: r.n_rows for r in text.sentiment_rates_by_channel(fb, lexicon(spark)).collect()}
    assert ch == {"web": 2, "unknown": 1, "app": 1}
    prod = text.product_sentiment_summary(fb, lexicon(spark)).collect()
    assert [(r.product, r.n_rows, r.avg_rating) for r in prod] == [("Mug", 2, 5.0)]


def test_current_labels_latest_wins(spark):
    import datetime as dt
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    log = spark.createDataFrame([
        (1, "positive ", t1, "a"), (1, " Negative", t2, "b"), (1, " Negative", t2, "b"),
        (2, None, t2, "c"), (2, "POSITIVE", t2, "d"), (3, "  ", t1, "e")],
        "feedback_id BIGINT, label STRING, labeled_at TIMESTAMP_NTZ, annotator STRING")
    got = {r.feedback_id: (r.label, r.annotator, r.n_labels) for r in current_labels(log).collect()}
    assert got == {1: ("NEGATIVE", "b", 2), 2: ("POSITIVE", "d", 2), 3: (None, "e", 1)}



def test_model_hook_scores_in_batches(spark):
    from tabsight.operators.model_hook import with_model_sentiment

    def stub_model():
        # A made-up stand-in for a trained sentiment model.
        import numpy as np

        def predict(texts):
            labels = np.array(["positive" if "good" in t.lower() else ("" if "?" in t else "negative") for t in texts])
            return {"label": labels, "score": np.full(len(texts), 0.9)}
        return predict

    fb = feedback(spark, ["Good stuff", "meh", "  ", None, "why?"])
    got = {r.feedback_id: (r.sentiment, r.confidence)
           for r in with_model_sentiment(fb, stub_model, max_chars=5).collect()}
    assert got == {0: ("POSITIVE", 0.9), 1: ("NEGATIVE", 0.9), 2: ("NEUTRAL", None), 3: ("NEUTRAL", None),
                   4: ("NEUTRAL", None)}
