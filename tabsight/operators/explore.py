"""The explorer: picker values, drill-down filters, breakdowns, sorted and preview rows.

Per-upload top-k lists use ``row_number() <= k``; Spark plans that as a
partial group limit in every map task, so a huge upload ships only k rows
per task to the final ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabsight.functions.cells import BARE_YEAR, month_label, number_or_zero, parse_date, parse_number, trim_ws
from tabsight.operators.profile import explorer_choices, value_type
from tabsight.plans.ranking import join_upload_facts
from tabsight.sources.tables import LEDGER_VALUE_COLUMNS

UNKNOWN = "Unknown"
DEFAULT_FILTERS = (("region", "North"), ("category", "Beverages"))


def _check_column(name: str) -> str:
    if name not in LEDGER_VALUE_COLUMNS:
        raise ValueError(f"{name!r} is not a ledger value column")
    return name


def dimension_values(lines: DataFrame, dimension: str = "region") -> DataFrame:
    """Sorted distinct trimmed values per upload (code-point order)."""
    v = trim_ws(_check_column(dimension))
    return (lines.where(F.col(dimension).isNotNull() & (v != "")).select("upload_id", v.alias("value"))
                 .distinct().orderBy("upload_id", "value"))


def _matches(filters):
    cond = F.lit(True)
    for col, value in filters:
        cond = cond & (F.coalesce(trim_ws(_check_column(col)), F.lit("")) == F.lit(value))
    return cond


def filter_drill(lines: DataFrame, filters=DEFAULT_FILTERS) -> DataFrame:
    """Rows whose trimmed cells equal every (column, value) filter; null compares as ''."""
    return lines.where(_matches(filters)).select("line_id", "upload_id")


def _group_key(dimension: str):
    t = trim_ws(_check_column(dimension))
    return F.when(F.col(dimension).isNull() | (t == ""), F.lit(UNKNOWN)).otherwise(t)


def dimension_breakdown(lines: DataFrame, dimension: str = "region", limit: int = 25) -> DataFrame:
    """Summed revenue (primary) and profit (secondary) per dimension value, the top ``limit``."""
    sums = (lines.select("upload_id", _group_key(dimension).alias("key"),
                         number_or_zero("revenue").alias("_r"), number_or_zero("profit").alias("_p"))
                 .groupBy("upload_id", "key").agg(F.sum("_r").alias("primary"), F.sum("_p").alias("secondary")))
    w = Window.partitionBy("upload_id").orderBy(F.col("primary").desc(), F.col("key").asc())
    return (sums.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= limit)
                .select("upload_id", "key", "primary", "secondary", "rank"))


def month_key(c: str = "order_date"):
    """'yyyy-MM' for a parseable date, 'yyyy-01' for a bare year, 'Unknown' when blank, else the text."""
    t = trim_ws(c)
    day = parse_date(c)
    return (F.when(F.col(c).isNull() | (t == ""), F.lit(UNKNOWN))
             .when(day.isNotNull(), month_label(day))
             .when(t.rlike(BARE_YEAR), F.concat(t, F.lit("-01")))
             .otherwise(t))


def monthly_series(lines: DataFrame) -> DataFrame:
    return (lines.select("upload_id", month_key().alias("key"),
                         number_or_zero("revenue").alias("_r"), number_or_zero("profit").alias("_p"))
                 .groupBy("upload_id", "key").agg(F.sum("_r").alias("primary"), F.sum("_p").alias("secondary"))
                 .orderBy("upload_id", "key"))


def breakdown_share(lines: DataFrame, dimension: str = "region") -> DataFrame:
    """Whole-percent share of each shown breakdown group in the shown revenue total."""
    shown = dimension_breakdown(lines, dimension)
    total = F.sum("primary").over(Window.partitionBy("upload_id"))
    return shown.select("upload_id", "key", "primary",
                        F.when(total != 0, F.round(F.lit(100.0) * F.col("primary") / total, 0)).cast("long")
                        .alias("share_pct"))


def explorer_view(lines: DataFrame, dimension: str = "product", metric: str | None = None,
                  secondary_metric: str | None = None, filters=(("region", "North"),), limit: int = 25) -> DataFrame:
    """The explorer's chart per upload: filtered rows by a dimension, with two summed metrics.

    Metrics default to those that :func:`profile.explorer_profile` picks. A
    dimension that is the upload's date column gives every month in order as a
    line; others give the ``limit`` highest values as a pie or as bars.
    """
    def chosen(name: str | None, default: str):
        return F.col(default) if name is None else F.lit(_check_column(name))

    choice = explorer_choices(lines).select(
        "upload_id", "_last_slice", F.coalesce(F.col("date_column") == dimension, F.lit(False)).alias("_dated"),
        chosen(metric, "primary_metric").alias("metric"), chosen(secondary_metric, "secondary_metric").alias("secondary_metric"))

    def amount(name: str):
        cell = F.lit(None).cast("string")
        for c in LEDGER_VALUE_COLUMNS:
            cell = F.when(F.col(name) == c, F.col(c)).otherwise(cell)
        return cell

    keep = lines.where(_matches(filters))
    rows = join_upload_facts(keep, choice).select(
        "upload_id", "_dated", "metric", "secondary_metric",
        F.when(F.col("_dated"), month_key(dimension)).otherwise(_group_key(dimension)).alias("key"),
        amount("metric").alias("_m"), amount("secondary_metric").alias("_s"))
    sums = rows.groupBy("upload_id", "_dated", "metric", "secondary_metric", "key").agg(
        F.sum(number_or_zero("_m")).alias("primary"), F.sum(number_or_zero("_s")).alias("secondary"))
    by_value = Window.partitionBy("upload_id").orderBy(F.col("primary").desc(), F.col("key").asc())
    top = sums.where(~F.col("_dated")).withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= limit)
    months = sums.where("_dated").withColumn(
        "rank", F.row_number().over(Window.partitionBy("upload_id").orderBy("key")))
    n_keys = sums.groupBy("upload_id").agg(F.count(F.lit(1)).alias("_n_keys"))
    chart = F.when(F.col("_dated"), "line").when(F.col("_n_keys") <= 6, "pie").otherwise("bar")
    return top.unionByName(months).join(n_keys, "upload_id").select(
        "upload_id", "key", F.col("rank").cast("int"), "metric", "secondary_metric", "primary", "secondary",
        chart.alias("chart"), value_type(F.col("metric")).alias("value_type"))


def sorted_rows(lines: DataFrame, sort_column: str = "revenue", descending: bool = True,
                limit: int = 100) -> DataFrame:
    """The first ``limit`` rows per upload by the parsed sort value; unreadable values sort last."""
    value = parse_number(_check_column(sort_column))
    order = F.col("value").desc_nulls_last() if descending else F.col("value").asc_nulls_last()
    w = Window.partitionBy("upload_id").orderBy(order, F.col("line_no").asc(), F.col("line_id").asc())
    return (lines.select("line_id", "upload_id", "line_no", value.alias("value"))
                 .withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= limit)
                 .select("line_id", "upload_id", "rank", "value"))


def preview_rows(lines: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of each upload in file order, cells unchanged."""
    w = Window.partitionBy("upload_id").orderBy("line_no", "line_id")
    return (lines.withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") <= n)
                 .select("line_id", "upload_id", "position", *LEDGER_VALUE_COLUMNS))
