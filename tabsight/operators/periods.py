"""Reporting periods for ledger rows: calendar months or years, else positional buckets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsight.functions.cells import month_label, month_ordinal, parse_date
from tabsight.plans.ranking import join_upload_facts, last_slice, row_positions

MIN_DATED_ROWS = 2      # parsed dates needed before calendar periods are used
MIN_MONTHS = 6          # distinct months needed for monthly (else yearly) periods
MIN_BUCKETS, MAX_BUCKETS, ROWS_PER_BUCKET = 4, 12, 10


def bucket_count(n: Column) -> Column:
    """k = min(12, max(4, ceil(n / 10)))."""
    return F.least(F.lit(MAX_BUCKETS), F.greatest(F.lit(MIN_BUCKETS), F.ceil(n / F.lit(ROWS_PER_BUCKET))))


def with_row_buckets(df: DataFrame, uploads: DataFrame | None = None) -> DataFrame:
    """Adds ``bucket`` (1-based): row i of n in (line_no, line_id) order goes to floor(i*k/n) + 1.

    With ``uploads``, only the rows of those uploads are numbered and returned.
    """
    pos = row_positions(df, ["upload_id"], "line_no", "line_id", out_col="_i", groups=uploads)
    k = bucket_count(F.col("_i_n"))
    return (pos.withColumn("bucket", (F.floor(F.col("_i") * k / F.col("_i_n")) + 1).cast("int"))
               .drop("_i", "_i_n"))


def row_periods(lines: DataFrame) -> DataFrame:
    return (with_row_buckets(lines.select("line_id", "upload_id", "line_no"))
            .select("line_id", "upload_id", "bucket", F.concat(F.lit("P"), F.col("bucket")).alias("period")))


def period_mode_expr() -> Column:
    """'month', 'year' or 'position' from the per-upload date counts."""
    return (F.when(F.col("_n_dated") >= MIN_DATED_ROWS,
                   F.when(F.col("_n_months") >= MIN_MONTHS, "month").otherwise("year"))
             .otherwise("position"))


def period_modes(df: DataFrame) -> DataFrame:
    """Per upload: how its rows are split into periods ('month', 'year' or 'position'), and its last slice."""
    day = parse_date("order_date")
    stats = df.groupBy("upload_id").agg(F.count(day).alias("_n_dated"),
                                        F.count_distinct(month_ordinal(day)).alias("_n_months"), last_slice())
    return stats.select("upload_id", period_mode_expr().alias("period_mode"), "_last_slice")


def with_periods(df: DataFrame) -> DataFrame:
    """Adds ``period`` and ``period_ord`` to rows holding upload_id, line_id, line_no and order_date.

    Months ('yyyy-MM', ordinal year*12+month-1) when the upload's parsed
    dates cover six months, years otherwise; rows whose date does not parse
    get null. Uploads with fewer than two parsed dates get positional
    buckets 'P1'..'Pk'. Columns of ``df`` pass through.
    """
    modes = period_modes(df)
    joined = join_upload_facts(df, modes.where("period_mode != 'position'"))
    day = parse_date("order_date")
    dated = joined.withColumns({
        "period": F.when(F.col("period_mode") == "month", month_label(day))
                   .otherwise(F.date_format(day, "yyyy")),
        "period_ord": F.when(F.col("period_mode") == "month", month_ordinal(day))
                       .otherwise(F.year(day).cast("long")),
    })
    positional = with_row_buckets(df, modes.where("period_mode = 'position'")).withColumns({
        "period": F.concat(F.lit("P"), F.col("bucket")),
        "period_ord": F.col("bucket").cast("long"),
    }).drop("bucket")
    return dated.drop("period_mode").unionByName(positional)


def calendar_periods(lines: DataFrame) -> DataFrame:
    return with_periods(lines.select("line_id", "upload_id", "line_no", "order_date")).select(
        "line_id", "upload_id", "period", "period_ord")
