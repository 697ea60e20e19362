"""Text analytics over feedback: cleaning, word counts, lexicon sentiment and its summaries.

The lexicon scorer is a fixed word list, so it is read once and inlined into
the plan as two hashed ``IN`` sets applied to each text's token array: no
Python, no shuffle, no per-token join, in batches and streams alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsight.functions.cells import is_blank, normalize_ws, trim_ws

POSITIVE, NEGATIVE, NEUTRAL = "POSITIVE", "NEGATIVE", "NEUTRAL"
LETTER_RUN = r"\p{L}+"


def clean_text(c: str | Column) -> Column:
    return normalize_ws(c)


def space_tokens(c: str | Column) -> Column:
    """Cleaned text, lower-cased, split on single spaces; empty text gives no tokens."""
    cleaned = F.lower(clean_text(c))
    return F.when(cleaned.isNull() | (cleaned == ""), F.array().cast("array<string>")).otherwise(
        F.split(cleaned, " "))


def letter_tokens(c: str | Column) -> Column:
    """Maximal runs of Unicode letters of the lower-cased text."""
    x = c if isinstance(c, Column) else F.col(c)
    return F.regexp_extract_all(F.lower(F.coalesce(x, F.lit(""))), F.lit(LETTER_RUN), 0)


def in_set(x: Column, terms: list[str]) -> Column:
    if not terms:
        return F.lit(False)
    return x.isin(*terms)


def lexicon_terms(lexicon: DataFrame) -> tuple[list[str], list[str]]:
    """Positive and negative terms. The lexicon is a fixed word list that doesn't grow with the texts."""
    rows = sorted(lexicon.select("term", "polarity").collect())
    return [r.term for r in rows if r.polarity > 0], [r.term for r in rows if r.polarity < 0]


def with_sentiment(df: DataFrame, lexicon: DataFrame, text_col: str = "content") -> DataFrame:
    """Adds ``sentiment``, ``net`` and ``confidence`` from the lexicon.

    net = positive-term tokens minus negative-term tokens (letter runs,
    lower-cased, repeats counted). Null or blank text is NEUTRAL with null
    confidence; otherwise NEGATIVE when net < 0, else POSITIVE, with
    confidence 1 / (1 + e^-|net|).
    """
    pos, neg = lexicon_terms(lexicon)
    toks = letter_tokens(text_col)
    net = (F.size(F.filter(toks, lambda t: in_set(t, pos)))
           - F.size(F.filter(toks, lambda t: in_set(t, neg)))).cast("int")
    scored = df.withColumn("net", net)
    blank = is_blank(text_col)
    return scored.withColumns({
        "sentiment": F.when(blank, F.lit(NEUTRAL)).when(F.col("net") < 0, F.lit(NEGATIVE)).otherwise(F.lit(POSITIVE)),
        "confidence": F.when(blank, F.lit(None).cast("double"))
                       .otherwise(F.lit(1.0) / (F.lit(1.0) + F.exp(-F.abs(F.col("net")).cast("double")))),
    })


def score_sentiment(feedback: DataFrame, lexicon: DataFrame) -> DataFrame:
    return with_sentiment(feedback, lexicon).select("feedback_id", "upload_id", "sentiment", "net", "confidence")


def sentiment_distribution(feedback: DataFrame, lexicon: DataFrame) -> DataFrame:
    return (with_sentiment(feedback.select("feedback_id", "upload_id", "content"), lexicon)
            .groupBy("upload_id", "sentiment").agg(F.count(F.lit(1)).alias("count")))


def rates(scored: DataFrame, group_cols: list[str]) -> DataFrame:
    """n_rows and the positive and negative percentages (2 dp) per group."""
    n = F.count(F.lit(1))
    pos = F.sum(F.when(F.col("sentiment") == POSITIVE, 1).otherwise(0))
    neg = F.sum(F.when(F.col("sentiment") == NEGATIVE, 1).otherwise(0))
    return scored.groupBy(*group_cols).agg(
        n.alias("n_rows"),
        F.round(F.lit(100.0) * pos / n, 2).alias("positive_pct"),
        F.round(F.lit(100.0) * neg / n, 2).alias("negative_pct"))


def sentiment_rates(feedback: DataFrame, lexicon: DataFrame) -> DataFrame:
    return rates(with_sentiment(feedback.select("feedback_id", "upload_id", "content"), lexicon), ["upload_id"])


def sentiment_rates_by_channel(feedback: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Rates per intake channel; 'Web ' and 'web' are one channel, blanks are 'unknown'."""
    ch = F.lower(trim_ws("channel"))
    scored = with_sentiment(feedback.select("feedback_id", "content", "channel"), lexicon)
    return rates(scored.withColumn("channel", F.when(F.col("channel").isNull() | (ch == ""), "unknown").otherwise(ch)),
                 ["channel"])


def product_sentiment_summary(feedback: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per product over all feedback: rows, positive and negative percentages, mean rating in 1..5."""
    p = trim_ws("product")
    scored = with_sentiment(feedback.select("feedback_id", "content", "rating", "product"), lexicon)
    scored = scored.where(F.col("product").isNotNull() & (p != "")).withColumn("product", p)
    base = rates(scored, ["product"])
    ratings = scored.groupBy("product").agg(
        F.avg(F.when((F.col("rating") >= 1) & (F.col("rating") <= 5), F.col("rating"))).alias("avg_rating"))
    return base.join(ratings, "product")


def top_words(tokens_df: DataFrame, group_cols: list[str], k: int) -> DataFrame:
    """Top-k tokens per group by count, ties to the smaller token; adds rank."""
    counts = tokens_df.groupBy(*group_cols, "word").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy(*group_cols).orderBy(F.col("count").desc(), F.col("word").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def word_frequency(feedback: DataFrame, k: int = 15) -> DataFrame:
    toks = feedback.select("upload_id", F.explode(space_tokens("content")).alias("word"))
    return top_words(toks, ["upload_id"], k).select("upload_id", "word", "count", "rank")


def negative_keywords(feedback: DataFrame, lexicon: DataFrame, k: int = 10) -> DataFrame:
    scored = with_sentiment(feedback.select("feedback_id", "upload_id", "content"), lexicon)
    toks = scored.where(F.col("sentiment") == NEGATIVE).select(
        "upload_id", F.explode(space_tokens("content")).alias("word"))
    return top_words(toks, ["upload_id"], k).select("upload_id", "word", "count", "rank")


def average_text_length(feedback: DataFrame) -> DataFrame:
    """Floor of the mean cleaned length (code points) over non-null, non-empty texts."""
    counted = F.col("content").isNotNull() & (F.col("content") != "")
    length = F.when(counted, F.length(clean_text("content")))
    return feedback.groupBy("upload_id").agg(
        F.count(length).alias("n_texts"),
        F.coalesce(F.floor(F.avg(length)), F.lit(0)).cast("long").alias("avg_length"))
