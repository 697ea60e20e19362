"""Profiling and data-quality checks for ledger uploads.

All per-upload figures come from one wide aggregate, :func:`column_profile`,
which counts present, numeric-parsing and date-parsing cells for all nine
value columns in a single pass with map-side partial aggregation. Long
(one-row-per-column) outputs unpivot that small result, never the raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsight.functions.cells import is_blank, is_present, parse_date, parse_number, trim_ws
from tabsight.plans.ranking import exact_quantiles, join_upload_facts, last_slice
from tabsight.sources.tables import LEDGER_VALUE_COLUMNS

NUMERIC_SHARE = 0.8   # share of present cells that must parse as numbers
DATE_SHARE = 0.75     # share of present cells that must parse as dates


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def with_parse_flags(lines: DataFrame, columns: list[str] = LEDGER_VALUE_COLUMNS) -> DataFrame:
    """The rows with parsed values ``_nv_c`` (number), ``_dv_c`` (date) and
    flags: ``_nn_c`` (non-null), ``_p_c`` (present), ``_n_c`` and ``_d_c`` (present and a number or a date).

    Values are parsed in one projection and the flags derived from them in
    the next, so every cell is parsed once however often it is used.
    """
    values = []
    for c in columns:
        values += [is_present(c).alias(f"_p_{c}"), parse_number(c).alias(f"_nv_{c}"), parse_date(c).alias(f"_dv_{c}")]
    parsed = lines.select("*", *values)
    flags = []
    for c in columns:
        flags += [F.col(c).isNotNull().alias(f"_nn_{c}"),
                  (F.col(f"_p_{c}") & F.col(f"_nv_{c}").isNotNull()).alias(f"_n_{c}"),
                  (F.col(f"_p_{c}") & F.col(f"_dv_{c}").isNotNull()).alias(f"_d_{c}")]
    return parsed.select("*", *flags)


def column_profile(lines: DataFrame, columns: list[str] = LEDGER_VALUE_COLUMNS) -> DataFrame:
    """One row per upload: row count and, per value column, presence and parse counts.

    Columns per value column ``c``: ``has_c`` (non-null in some row),
    ``present_c``, ``numeric_c``, ``date_c``, ``type_c``.
    """
    # One row per cell keeps the generated code small: nine columns side by side take longer to compile than to run.
    cells = lines.select("upload_id", "line_no", F.posexplode(F.array(*columns)).alias("at", "cell"))
    present, number, day = is_present("cell"), parse_number("cell").isNotNull(), parse_date("cell").isNotNull()
    counts = cells.groupBy("upload_id", "at").agg(
        F.count(F.lit(1)).alias("n_rows"), last_slice(), (F.count("cell") > 0).alias("has"), F.count_if(present).alias("present"),
        F.count_if(present & number).alias("numeric"), F.count_if(present & day).alias("date"))
    prof = counts.groupBy("upload_id").agg(F.max("n_rows").alias("n_rows"), F.max("_last_slice").alias("_last_slice"), *[
        F.max(F.when(F.col("at") == i, F.col(part))).alias(f"{part}_{c}")
        for i, c in enumerate(columns) for part in ("has", "present", "numeric", "date")])
    for c in columns:
        n, num, dt = F.col(f"present_{c}"), F.col(f"numeric_{c}"), F.col(f"date_{c}")
        prof = prof.withColumn(
            f"type_{c}",
            F.when((n > 0) & (num >= F.lit(NUMERIC_SHARE) * n), "numeric")
             .when((n > 0) & (dt >= F.lit(DATE_SHARE) * n), "date")
             .otherwise("categorical"))
    return prof


def unpivot_profile(prof: DataFrame, columns: list[str] = LEDGER_VALUE_COLUMNS) -> DataFrame:
    """Long form of :func:`column_profile`, only the columns an upload has."""
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("column_pos"),
                 F.col(f"has_{c}").alias("has"), F.col(f"present_{c}").alias("n_present"),
                 F.col(f"numeric_{c}").alias("n_numeric"), F.col(f"date_{c}").alias("n_date"),
                 F.col(f"type_{c}").alias("type"))
        for i, c in enumerate(columns)]))
    return (prof.select("upload_id", "n_rows", rows.alias("p")).select("upload_id", "n_rows", "p.*")
                .where("has").drop("has"))


def infer_column_types(lines: DataFrame) -> DataFrame:
    """numeric / date / categorical per (upload, column) from the share of cells that parse."""
    return unpivot_profile(column_profile(lines)).select(
        "upload_id", "column_name", "n_present", "n_numeric", "n_date", "type")


def with_upload_types(lines: DataFrame, prof: DataFrame | None = None) -> DataFrame:
    """Ledger rows with their upload's ``has_c`` and ``type_c`` columns attached.

    The profile has one row per upload and is joined in slices of a hot upload.
    """
    prof = column_profile(lines) if prof is None else prof
    keep = ["upload_id", "n_rows", "_last_slice"] + [f"has_{c}" for c in LEDGER_VALUE_COLUMNS] + \
           [f"type_{c}" for c in LEDGER_VALUE_COLUMNS]
    # Parse flags are computed before the join so the predicates after it stay small.
    return join_upload_facts(with_parse_flags(lines), prof.select(*keep))


def cell_fits_type(c: str) -> Column:
    """A present cell of a numeric or date column parses as its type; missing cells always fit."""
    t = F.col(f"type_{c}")
    return (~F.col(f"_p_{c}")
            | ((t == "numeric") & F.col(f"_n_{c}"))
            | ((t == "date") & F.col(f"_d_{c}"))
            | (t == "categorical"))


def row_is_valid(columns: list[str] = LEDGER_VALUE_COLUMNS) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & cell_fits_type(c)
    return cond


def row_is_complete_and_valid(columns: list[str] = LEDGER_VALUE_COLUMNS) -> Column:
    """No missing cell in the upload's columns, and every typed cell parses."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & (~F.col(f"has_{c}") | (F.col(f"_p_{c}") & cell_fits_type(c)))
    return cond


def dataset_overview(lines: DataFrame) -> DataFrame:
    """Rows, columns, missing cells and completeness per upload."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in LEDGER_VALUE_COLUMNS:
        aggs += [(F.count(c) > 0).alias(f"has_{c}"), _count_if(is_blank(c)).alias(f"blank_{c}")]
    per = lines.groupBy("upload_id").agg(*aggs)
    n_cols = sum(F.col(f"has_{c}").cast("int") for c in LEDGER_VALUE_COLUMNS)
    missing = sum(F.when(F.col(f"has_{c}"), F.col(f"blank_{c}")).otherwise(0) for c in LEDGER_VALUE_COLUMNS)
    per = per.select("upload_id", "n_rows", n_cols.cast("int").alias("n_columns"),
                     missing.cast("long").alias("missing_cells"))
    cells = F.col("n_rows") * F.col("n_columns")
    return per.withColumn("completeness_pct",
                          (F.lit(100.0) * (cells - F.col("missing_cells")) / F.greatest(F.lit(1), cells))
                          .cast("double"))


def type_consistency_from_profile(prof: DataFrame) -> DataFrame:
    scores, n_cols = [], []
    for c in LEDGER_VALUE_COLUMNS:
        n = F.col(f"present_{c}")
        m = F.greatest(F.col(f"numeric_{c}"), F.col(f"date_{c}"))
        score = F.when(n > 0, F.lit(1.0) - F.greatest(m, n - m) / n).otherwise(F.lit(0.0))
        scores.append(F.when(F.col(f"has_{c}"), score).otherwise(F.lit(0.0)))
        n_cols.append(F.col(f"has_{c}").cast("int"))
    n_columns = sum(n_cols)
    return prof.select(
        "upload_id", n_columns.cast("int").alias("n_columns"),
        F.when(n_columns > 0, sum(scores) / n_columns).otherwise(F.lit(0.0)).cast("double").alias("inconsistency"))


def type_consistency(lines: DataFrame) -> DataFrame:
    """Mean per-column mix of numbers and dates (0 = uniform, 0.5 = evenly mixed)."""
    return type_consistency_from_profile(column_profile(lines))


def unclean_rows_from_typed(typed: DataFrame) -> DataFrame:
    valid = typed.where(row_is_complete_and_valid())
    distinct_valid = (valid.groupBy("upload_id", *LEDGER_VALUE_COLUMNS).agg(F.lit(1).alias("_one"))
                           .groupBy("upload_id").agg(F.count(F.lit(1)).alias("distinct_valid")))
    n_rows = typed.groupBy("upload_id").agg(F.count(F.lit(1)).alias("n_rows"))
    out = n_rows.join(distinct_valid, "upload_id", "left").fillna(0, ["distinct_valid"])
    return out.select("upload_id", "n_rows", F.col("distinct_valid").cast("long").alias("distinct_valid"),
                      (F.col("n_rows") - F.col("distinct_valid")).cast("long").alias("unclean"),
                      ((F.col("n_rows") - F.col("distinct_valid")) / F.col("n_rows")).cast("double")
                      .alias("unclean_ratio"))


def unclean_rows(lines: DataFrame) -> DataFrame:
    """Rows that repeat another row, miss a cell, or hold a cell failing its column's type."""
    return unclean_rows_from_typed(with_upload_types(lines))


def _grade(ratio: Column, pass_below: float, warn_below: float) -> Column:
    return F.when(ratio < pass_below, "pass").when(ratio < warn_below, "warning").otherwise("fail")


def upload_quality_report(lines: DataFrame) -> DataFrame:
    """Five checks, a 0-100 score and a traffic light per upload."""
    prof = column_profile(lines)
    overview = dataset_overview(lines)
    unclean = unclean_rows_from_typed(with_upload_types(lines, prof))
    consistency = type_consistency_from_profile(prof).drop("n_columns")
    rep = overview.join(unclean.drop("n_rows"), "upload_id").join(consistency, "upload_id")
    cells = F.col("n_rows") * F.col("n_columns")
    checks = {
        "cleanliness": _grade(F.col("unclean") / F.col("n_rows"), 0.05, 0.20),
        "completeness": _grade(F.col("missing_cells") / F.greatest(cells, F.lit(1)), 0.05, 0.20),
        "consistency": _grade(F.col("inconsistency"), 0.10, 0.25),
        "robustness": F.when(F.col("n_rows") > 50, "pass").otherwise("warning"),
        "diversity": F.when(F.col("n_columns") > 3, "pass").otherwise("warning"),
    }
    rep = rep.select("upload_id", "n_rows", "n_columns", *[v.alias(k) for k, v in checks.items()])
    fails = sum((F.col(k) == "fail").cast("int") for k in checks)
    warns = sum((F.col(k) == "warning").cast("int") for k in checks)
    return rep.select(
        "*",
        F.greatest(F.lit(0), F.lit(100) - fails * 40 - warns * 15).cast("int").alias("score"),
        F.when(fails > 0, "red").when(warns >= 2, "yellow").otherwise("green").alias("status"))


def column_cells(lines: DataFrame, prof: DataFrame) -> DataFrame:
    """Long (upload, column, raw cell) rows for the columns each upload has, with the column type."""
    types = [F.when(F.col(f"has_{c}"), F.col(f"type_{c}")).alias(f"type_{c}") for c in LEDGER_VALUE_COLUMNS]
    typed = join_upload_facts(lines, prof.select("upload_id", "_last_slice", *types))
    return typed.select("upload_id", "line_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw"), F.col(f"type_{c}").alias("type"))
        for c in LEDGER_VALUE_COLUMNS])).alias("x")).select("upload_id", "line_id", "x.*").where("type is not null")


def summary_statistics(lines: DataFrame) -> DataFrame:
    """Per (upload, column): numeric summary with exact quartiles, or count/unique/top/freq."""
    prof = column_profile(lines).checkpoint()  # a row per upload
    cells = column_cells(lines, prof)
    numeric = (cells.where(F.col("type") == "numeric")
                    .select("upload_id", "column_name", parse_number("raw").alias("v"))
                    .where(F.col("v").isNotNull()))
    moments = numeric.groupBy("upload_id", "column_name").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    counts = numeric.groupBy("upload_id", "column_name", "v").agg(F.count("*").alias("n"))
    quart = exact_quantiles(counts, ["upload_id", "column_name"], "v", {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    num_out = moments.join(quart, ["upload_id", "column_name"], "left")
    other = (cells.where(F.col("type") != "numeric").where(is_present("raw"))
                  .groupBy("upload_id", "column_name", "raw").agg(F.count(F.lit(1)).alias("freq")))
    other_out = other.groupBy("upload_id", "column_name").agg(
        F.sum("freq").cast("long").alias("count"), F.count(F.lit(1)).alias("unique"),
        F.min_by(F.struct(F.col("raw").alias("top"), F.col("freq")),
                 F.struct((-F.col("freq")).alias("nf"), F.col("raw"))).alias("t"))
    all_cols = unpivot_profile(prof).select("upload_id", "column_name", "type")
    joined = (all_cols.join(num_out, ["upload_id", "column_name"], "left")
                      .join(other_out.select("upload_id", "column_name", F.col("count").alias("o_count"),
                                             "unique", F.col("t.top").alias("top"), F.col("t.freq").alias("freq")),
                            ["upload_id", "column_name"], "left"))
    is_num = F.col("type") == "numeric"
    return joined.select(
        "upload_id", "column_name",
        F.coalesce(F.when(is_num, F.col("count")).otherwise(F.col("o_count")), F.lit(0)).cast("long").alias("count"),
        F.when(is_num, F.col("mean")).alias("mean"), F.when(is_num, F.col("std")).alias("std"),
        F.when(is_num, F.col("min")).alias("min"), F.when(is_num, F.col("p25")).alias("p25"),
        F.when(is_num, F.col("p50")).alias("p50"), F.when(is_num, F.col("p75")).alias("p75"),
        F.when(is_num, F.col("max")).alias("max"),
        F.when(~is_num, F.col("unique")).cast("long").alias("unique"),
        F.when(~is_num, F.col("top")).alias("top"),
        F.when(~is_num, F.col("freq")).cast("long").alias("freq"))


def explorer_choices(lines: DataFrame) -> DataFrame:
    """Default date column, dimension and metrics per upload; see :func:`explorer_profile`."""
    prof = column_profile(lines)
    date_words = ("date", "time", "month", "year")
    dim_words = ("region", "category", "segment", "product")
    metric_words = ("revenue", "sales", "profit", "amount", "value")
    cols = []
    for i, c in enumerate(LEDGER_VALUE_COLUMNS):
        has = F.col(f"has_{c}")
        numeric = has & (F.col(f"numeric_{c}") >= F.lit(0.6) * F.col("n_rows")) & (F.col("n_rows") > 0)
        datey = has & (F.lit(any(w in c for w in date_words))
                       | ((F.col(f"present_{c}") >= 5) & (F.col(f"date_{c}") >= F.lit(0.7) * F.col(f"present_{c}"))))
        cols.append(F.struct(F.lit(i).alias("pos"), F.lit(c).alias("name"), has.alias("has"),
                             numeric.alias("numeric"), datey.alias("datey"),
                             F.lit(any(w in c for w in dim_words)).alias("dimlike"),
                             F.lit(any(w in c for w in metric_words)).alias("metriclike")))
    arr = F.array(*cols)

    def first_name(pred):
        return F.try_element_at(F.filter(arr, pred), F.lit(1))["name"]

    date_col = first_name(lambda x: x["has"] & x["datey"])
    dim = F.coalesce(date_col, first_name(lambda x: x["has"] & x["dimlike"] & ~x["numeric"]),
                     first_name(lambda x: x["has"] & ~x["numeric"]), first_name(lambda x: x["has"]))
    numerics = F.filter(arr, lambda x: x["has"] & x["numeric"])
    primary = F.coalesce(first_name(lambda x: x["has"] & x["numeric"] & x["metriclike"]),
                         F.try_element_at(numerics, F.lit(1))["name"])
    secondary = F.try_element_at(F.filter(numerics, lambda x: x["name"] != primary), F.lit(1))["name"]
    return prof.select("upload_id", "n_rows", "_last_slice", date_col.alias("date_column"), dim.alias("dimension"),
                       primary.alias("primary_metric"), secondary.alias("secondary_metric"))


MONEY_WORDS = ("revenue", "sales", "profit", "cost", "amount", "price")


def value_type(metric: Column) -> Column:
    """'currency' for a metric whose name speaks of money, else 'number'."""
    return F.when(metric.rlike("|".join(MONEY_WORDS)), "currency").otherwise("number")


def explorer_profile(lines: DataFrame) -> DataFrame:
    """Default explorer choices per upload: date column, dimension, primary and secondary metric.

    A column is numeric when at least 60% of its rows parse as numbers; a
    date column is the first whose name mentions date, time, month or year,
    or that has at least 5 values of which 70% parse as dates. The dimension
    is the date column, else a region/category/segment/product column,
    else the first categorical one. The primary metric is a revenue-like
    column, else the first numeric one; the secondary is the next numeric one.
    """
    choice = explorer_choices(lines)
    # Chart for the default view: a line over the date column, a pie for 1-6 distinct
    # values of the dimension, else bars; currency when the metric names money.
    picked = join_upload_facts(lines, choice.select("upload_id", "dimension", "_last_slice"))
    value = F.lit(None).cast("string")
    for c in reversed(LEDGER_VALUE_COLUMNS):
        value = F.when(F.col("dimension") == c, trimmed_label(c)).otherwise(value)
    n_values = (picked.select("upload_id", value.alias("_v")).where(F.col("_v").isNotNull()).distinct()
                .groupBy("upload_id").agg(F.count(F.lit(1)).alias("n_dimension_values")))
    out = choice.join(n_values, "upload_id", "left").fillna(0, ["n_dimension_values"])
    return out.select(
        "upload_id", "n_rows", "date_column", "dimension", "primary_metric", "secondary_metric",
        F.col("n_dimension_values").cast("long"),
        F.when(F.col("dimension").isNotNull() & (F.col("dimension") == F.col("date_column")), "line")
         .when((F.col("n_dimension_values") >= 1) & (F.col("n_dimension_values") <= 6), "pie")
         .otherwise("bar").alias("chart_type"),
        value_type(F.col("primary_metric")).alias("value_type"))


def trimmed_label(c: str) -> Column:
    t = trim_ws(c)
    return F.when(t != "", t)
