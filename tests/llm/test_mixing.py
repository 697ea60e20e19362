"""Mixing on made-up tables."""

import numpy as np
from pyspark.sql import functions as F

from tabsight.llm import mixing


def test_rake_reaches_all_marginals():
    rng = np.random.default_rng(4)
    table = rng.random((4, 3, 2))
    table[1, 2, 0] = 0
    targets = [np.array([0.1, 0.2, 0.3, 0.4]), np.array([0.5, 0.25, 0.25]), np.array([0.9, 0.1])]
    a, b, c = mixing.rake(table, targets)
    fitted = table * a[:, None, None] * b[None, :, None] * c
    for axis, target in enumerate(targets):
        assert np.allclose(fitted.sum(axis=tuple({0, 1, 2} - {axis})), target, atol=1e-5)


def test_scarce_labels_are_taken_whole():
    chances = mixing.draw_chances(np.array([1.0, 500.0, 499.0]), np.array([1000.0, 1.0, 2.0]), 0.5)
    assert chances[0] == 1 and np.isclose(chances[2], 2 * chances[1])
    assert np.isclose((chances * [1, 500, 499]).sum(), 500)


def test_as_much_is_drawn_as_the_targets_allow():
    even = np.array([0.5, 0.5])
    assert mixing.largest_share(np.array([[30.0, 20.0], [20.0, 30.0]]), [even, even]) == 1
    assert np.isclose(mixing.largest_share(np.array([800.0, 200.0]), [even]), 0.4, atol=0.005)
    # The third label has next to nothing: it is taken whole and doesn't hold the others back.
    scarce, targets = np.array([600.0, 399.0, 1.0]), np.array([0.4, 0.4, 0.2])
    share = mixing.largest_share(scarce, [targets])
    assert np.isclose(share, 0.799, atol=0.005)
    assert np.allclose(scarce * mixing.fit_draw(scarce, [targets], share), [399, 399, 1], atol=4)
    # All of the first source is in one language, so these targets contradict each other.
    assert mixing.largest_share(np.array([[500.0, 0.0], [0.0, 500.0]]), [even, np.array([0.9, 0.1])]) >= 0.1


def test_targets_hold_where_cells_run_out():
    table = np.random.default_rng(8).pareto(1.0, (6, 4, 2))
    targets = [table.sum(axis=(1, 2)) ** 0.8, table.sum(axis=(0, 2)) ** 0.8, np.array([0.5, 0.5])]
    targets = [t / t.sum() for t in targets]
    share = mixing.largest_share(table, targets)
    drawn = table * mixing.fit_draw(table, targets, share)
    assert (drawn <= table * (1 + 1e-9)).all() and np.isclose(drawn.sum(), share * table.sum(), rtol=1e-3)
    for axis, target in enumerate(targets):
        assert np.allclose(drawn.sum(axis=tuple({0, 1, 2} - {axis})) / drawn.sum(), target, rtol=0.01)


def test_mix(spark):
    rows = [(i, "a" if i % 10 < 7 else "b" if i % 10 < 9 else None, "en" if i % 3 else "de", "word " * 20) for i in range(6000)]
    rows += [(7000, "rare", "en", "x" * 100), (7001, "a", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, text string")
    mixed = mixing.mix(docs, {"source": {"a": 0.4, "b": 0.4, "rare": 0.1}, "lang": {"en": 0.5, "de": 0.5}}, share=0.3).cache()
    assert mixed.count() == len(rows) and mixed.where("doc_id = 7000").first().probability == 1
    drawn = mixed.where("drawn")
    total = drawn.agg(F.sum("n_tokens")).first()[0]
    assert abs(total / mixed.agg(F.sum("n_tokens")).first()[0] - 0.3) < 0.03
    by_source = {r[0]: r[1] / total for r in drawn.groupBy("source").agg(F.sum("n_tokens")).collect()}
    assert abs(by_source["a"] - by_source["b"]) < 0.05
    assert mixing.mix(docs.limit(0), {"source": {"a": 1.0}}).count() == 0


def test_unlisted_labels_keep_their_share(spark):
    sources = ["a"] * 5 + ["b"] * 3 + ["new", None]
    docs = spark.createDataFrame([(i, sources[i % 10], "word " * 20) for i in range(4000)], "doc_id long, source string, text string")
    mixed = mixing.mix(docs, {"source": {"a": 0.5, "b": 0.5}}, share=0.5)
    drawn = {r[0]: r[1] for r in mixed.where("drawn").groupBy("source").count().collect()}
    total = sum(drawn.values())
    assert abs((drawn["new"] + drawn[None]) / total - 0.2) < 0.04 and min(drawn["new"], drawn[None]) > 100
    assert abs(drawn["a"] / total - 0.4) < 0.04 and abs(drawn["b"] / total - 0.4) < 0.04
    assert mixing.mix(docs, {"source": {"a": 0.5, "b": 0.5, "other": 0.0}}).where("drawn and source is null").count() == 0


def test_topics(spark):
    texts = ["Licensed software: the API server", "the court and the law", "nothing", "", None]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select(mixing.topic_of(F.col("text"))).collect()
    assert [r[0] for r in found] == ["software", "law", "other", "other", "other"]
