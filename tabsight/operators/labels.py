"""Human sentiment labels: the current label per feedback row from the label log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsight.functions.cells import trim_ws


def normalized_label(c: str = "label") -> Column:
    """Trimmed, upper-cased label; null for null or blank."""
    t = F.upper(trim_ws(c))
    return F.when(t != "", t)


def current_labels(log: DataFrame) -> DataFrame:
    """One row per feedback_id: the latest label wins.

    Ties on labeled_at go to the smallest normalised label (nulls last),
    then the smallest annotator. n_labels counts distinct (label,
    labeled_at, annotator) rows, so exact repeats count once. Both are
    partial aggregates, so a much-relabelled row is no hot spot.
    """
    keyed = log.select("feedback_id", "label", "labeled_at", "annotator",
                       normalized_label("label").alias("norm"))
    order = F.struct((-F.unix_micros(F.col("labeled_at").cast("timestamp"))).alias("t"),
                     F.col("norm").isNull().alias("null_last"), F.col("norm"), F.col("annotator"))
    winner = F.min_by(F.struct("norm", "labeled_at", "annotator"), order)
    out = keyed.groupBy("feedback_id").agg(
        winner.alias("w"),
        F.count_distinct(F.struct("label", "labeled_at", "annotator")).alias("n_labels"))
    return out.select("feedback_id", F.col("w.norm").alias("label"),
                      F.col("w.labeled_at").alias("labeled_at"), F.col("w.annotator").alias("annotator"),
                      F.col("n_labels").cast("long"))
