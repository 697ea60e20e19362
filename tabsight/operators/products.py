"""Products over all uploads: sales beside customer feedback, and segments of similar products."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsight.operators.kpis import product_sales
from tabsight.operators.text import product_sentiment_summary

SEGMENTS = 4
STARTS = 5   # seeded starts of the clustering, the tightest of which is kept


def product_scorecard(lines: DataFrame, feedback: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Sales, profit, sentiment and rating of every product that was sold or reviewed."""
    sales = product_sales(lines).withColumnRenamed("n_rows", "n_sales")
    views = product_sentiment_summary(feedback, lexicon).withColumnRenamed("n_rows", "n_texts")
    return sales.join(views, "product", "full").fillna(0, ["sales", "profit", "n_sales", "n_texts"]).select(
        "product", "sales", "profit", "n_sales", "n_texts", "positive_pct", "negative_pct", "avg_rating")


def segment_products(lines: DataFrame, starts: int = STARTS) -> DataFrame:
    """Four segments of products by number of sales, revenue per sale and margin.

    The measures are scaled to mean 0 and deviation 1 and clustered with
    k-means. The scaled products are stored in a fixed order, so that the same
    input gives the same segments.
    """
    measured = product_sales(lines).select(
        "product", "n_rows", (F.col("sales") / F.col("n_rows")).alias("mean_revenue"),
        F.when(F.col("sales") > 0, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("profit") / F.col("sales"))))
         .otherwise(F.lit(0.0)).alias("margin"))
    raw = measured.withColumns({"_a": F.log1p("n_rows"), "_b": F.log1p(F.greatest("mean_revenue", F.lit(0.0))),
                                "_c": F.col("margin")}).checkpoint()
    stats = raw.agg(*[f(c).alias(f"{n}{c}") for c in ("_a", "_b", "_c") for n, f in (("m", F.avg), ("s", F.stddev_pop))])
    scaled = [F.when(F.col(f"s{c}") > 1e-12, F.round((F.col(c) - F.col(f"m{c}")) / F.col(f"s{c}"), 9)).otherwise(F.lit(0.0))
              for c in ("_a", "_b", "_c")]
    n_parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    points = (raw.join(F.broadcast(stats)).withColumn("features", array_to_vector(F.array(*scaled)))  # one row of statistics
                 .select("product", "n_rows", "mean_revenue", "margin", "features")
                 .repartition(n_parts, "product").sortWithinPartitions("product").checkpoint())
    if points.isEmpty():
        return points.select("product", F.lit(1).alias("segment"), "n_rows", "mean_revenue", "margin")
    fits = [KMeans(k=SEGMENTS, seed=seed, maxIter=50).fit(points) for seed in range(1, starts + 1)]
    best = min(fits, key=lambda model: model.summary.trainingCost)
    return best.transform(points).select("product", (F.col("prediction") + 1).alias("segment"), "n_rows", "mean_revenue",
                                         "margin")
