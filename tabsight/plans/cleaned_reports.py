"""Key figures of ledger uploads from their cleaned rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsight.operators import kpis
from tabsight.operators.profile import column_profile
from tabsight.plans.ranking import join_upload_facts
from tabsight.sources.tables import LEDGER_LABEL_COLUMNS, LEDGER_NUMERIC_CANDIDATES, LEDGER_VALUE_COLUMNS


def report_cleaned_ledgers(lines: DataFrame, cleaned: DataFrame, prof: DataFrame | None = None) -> DataFrame:
    """One row per upload of ``lines``, its figures taken from the rows that cleaning left.

    Only numeric columns count as measures; the first of them stands in for a
    missing revenue column. Uploads without rows left are marked 'unclean'.
    ``prof`` is the column profile of ``lines``, if it is known already.
    """
    prof = column_profile(lines).checkpoint() if prof is None else prof  # a row per upload
    types = prof.select("upload_id", "_last_slice", *[F.when(F.col(f"has_{c}"), F.col(f"type_{c}")).alias(f"type_{c}") for c in LEDGER_VALUE_COLUMNS])
    rows = join_upload_facts(cleaned, types)
    first = F.coalesce(*[F.when(F.col(f"type_{c}") == "numeric", F.col(c)) for c in ["revenue", *LEDGER_VALUE_COLUMNS]])
    measures = {c: F.when(F.col(f"type_{c}") == "numeric", F.col(c)) for c in LEDGER_NUMERIC_CANDIDATES}
    labels = {c: F.when(F.col(f"type_{c}") == "categorical", F.col(c)) for c in LEDGER_LABEL_COLUMNS}
    rows = rows.withColumns(measures | labels | {"revenue": first}).checkpoint()
    every = kpis.all_period_sums(rows).checkpoint()
    totals = kpis.totals_from(every).withColumnRenamed("n_rows", "n_clean")
    change = kpis.headline_of(every).where("metric = 'revenue'").select("upload_id", F.col("change_pct").alias("revenue_change_pct"))
    forecast = kpis.forecast_of(every).groupBy("upload_id").agg(F.array_sort(F.collect_list(F.struct("h", "predicted"))).alias("_f")).select(
        "upload_id", F.col("_f.predicted").alias("forecast"))
    report = prof.select("upload_id").join(totals, "upload_id", "left").join(change, "upload_id", "left").join(forecast, "upload_id", "left")
    for c in LEDGER_LABEL_COLUMNS:
        report = report.join(kpis.top_by_sales(rows, c, 1).select("upload_id", F.col(c).alias(f"top_{c}")), "upload_id", "left")
    return report.select(
        "upload_id", F.when(F.col("n_clean").isNull(), "unclean").otherwise("ok").alias("status"),
        F.coalesce("n_clean", F.lit(0)).cast("long").alias("n_clean"), "revenue", "expenses", "profit", "loss",
        F.when(F.col("orders") == 0, F.col("n_clean").cast("double")).otherwise(F.col("orders")).alias("orders"),
        "revenue_change_pct", "forecast", "top_category", "top_region", "top_product")
