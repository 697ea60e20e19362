"""Cleaning operators: whitespace, empty and duplicate rows, coercion, validation, imputation.

Every operator is a DataFrame-to-DataFrame transformation over whole
tables; per-upload decisions (column types, fill values) are small
aggregates joined back on ``upload_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsight.functions.cells import normalize_ws, parse_date, parse_number, plain_number, trim_ws
from tabsight.operators.profile import column_profile, row_is_valid, unpivot_profile, with_upload_types
from tabsight.plans.ranking import exact_quantiles, join_upload_facts, last_slice
from tabsight.sources.tables import LEDGER_LABEL_COLUMNS, LEDGER_NUMERIC_CANDIDATES, LEDGER_VALUE_COLUMNS

UNSPECIFIED = "Unspecified"


def normalize_whitespace(feedback: DataFrame) -> DataFrame:
    """content_clean: whitespace runs to one space, ends trimmed; changed flags a difference."""
    clean = normalize_ws("content")
    return feedback.select("feedback_id", clean.alias("content_clean"),
                           (clean != F.col("content")).alias("changed"))


def drop_empty_rows(lines: DataFrame) -> DataFrame:
    """Rows with at least one value cell that is neither null nor the empty string."""
    keep = F.lit(False)
    for c in LEDGER_VALUE_COLUMNS:
        keep = keep | (F.col(c).isNotNull() & (F.col(c) != ""))
    return lines.where(keep).select("line_id", "upload_id", "line_no", *LEDGER_VALUE_COLUMNS)


def first_of_duplicates(lines: DataFrame) -> DataFrame:
    """Per upload and set of rows with equal raw cells, the first row and the set's size.

    A hash aggregate on the nine cells; nulls group together. Partial
    aggregation bounds the work for a hot set of identical rows.
    """
    agg = lines.groupBy("upload_id", *LEDGER_VALUE_COLUMNS).agg(
        F.min(F.struct("line_no", "line_id")).alias("first"), F.count(F.lit(1)).alias("n_copies"))
    return agg.select(F.col("first.line_id").alias("line_id"), "upload_id",
                      F.col("first.line_no").alias("line_no"), *LEDGER_VALUE_COLUMNS, "n_copies")


def drop_duplicate_rows(lines: DataFrame) -> DataFrame:
    return first_of_duplicates(lines).select("line_id", "upload_id", "line_no", "n_copies")


def coerce_numeric(lines: DataFrame) -> DataFrame:
    return lines.select("line_id", *[parse_number(c).alias(c) for c in LEDGER_NUMERIC_CANDIDATES])


def coerce_dates(lines: DataFrame) -> DataFrame:
    return lines.select("line_id", parse_date("order_date").alias("order_day"))


def trim_categoricals(lines: DataFrame) -> DataFrame:
    """Label cells trimmed, blanks to null; n_trimmed counts non-null cells that changed."""
    outs, changed = [], []
    for c in LEDGER_LABEL_COLUMNS:
        t = trim_ws(c)
        outs.append(F.when(t != "", t).alias(c))
        changed.append(F.when(F.col(c).isNotNull() & (t != F.col(c)), 1).otherwise(0))
    return lines.select("line_id", *outs, sum(changed).cast("int").alias("n_trimmed"))


def valid_rows(lines: DataFrame, prof: DataFrame | None = None) -> DataFrame:
    """Rows whose present numeric and date cells all parse, with type columns attached."""
    return with_upload_types(lines, prof).where(row_is_valid())


def drop_invalid_rows(lines: DataFrame) -> DataFrame:
    return valid_rows(lines).select("line_id", "upload_id")


def _long_cells(typed: DataFrame, columns: list[str]) -> DataFrame:
    """(upload, line, column) cells of the columns each upload has, with type and parsed values."""
    return typed.select("upload_id", "line_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw"), F.col(f"type_{c}").alias("type"),
                 F.col(f"has_{c}").alias("has"), F.col(f"_p_{c}").alias("present"),
                 F.col(f"_nv_{c}").alias("num"), F.col(f"_dv_{c}").alias("day"))
        for c in columns])).alias("x")).select("upload_id", "line_id", "x.*").where("has").drop("has")


def _value_counts(valid: DataFrame, types: tuple[str, ...]) -> DataFrame:
    """Rows ``n`` of each value in the columns of the given types: a number, or a text for the mode; neither is a gap."""
    number = F.when(F.col("type") == "numeric", F.col("num"))
    text = F.when(F.col("type") != "numeric", _mode_value(F.col("raw"), F.col("type"), F.col("day"), F.col("present")))
    return (_long_cells(valid, LEDGER_VALUE_COLUMNS).where(F.col("type").isin(*types))
            .groupBy("upload_id", "column_name", "type", number.alias("v"), text.alias("text")).agg(F.count("*").alias("n")))


def column_fills(valid: DataFrame, types: tuple[str, ...] = ("numeric", "date", "categorical")) -> DataFrame:
    """What fills the gaps of each column of valid rows: the median as ``median``, else the mode as ``mode``; and ``n_filled``.

    All come from one count of distinct values. Medians read it several times,
    so it is stored for them instead of counting all cells again.
    """
    counts, column = _value_counts(valid, types), ["upload_id", "column_name"]
    if "numeric" in types:
        counts = counts.checkpoint()
    text = F.col("text").isNotNull()
    fills = counts.groupBy(*column, "type").agg(
        F.sum(F.when(F.col("v").isNull() & ~text, F.col("n")).otherwise(0)).alias("n_filled"),
        F.min_by("text", F.when(text, F.struct((-F.col("n")).alias("nn"), F.col("text")))).alias("mode"))
    if "numeric" in types:
        fills = fills.join(exact_quantiles(counts, column, "v", {"median": 0.5}), column, "left")
    median = F.coalesce("median", F.lit(0.0)) if "numeric" in types else F.lit(None).cast("double")
    return fills.select(*column, "type", F.when(F.col("type") == "numeric", median).alias("median"),
                        F.when(F.col("type") == "categorical", F.coalesce("mode", F.lit(UNSPECIFIED))).otherwise(F.col("mode")).alias("mode"), "n_filled")


def _for_all_columns(prof: DataFrame, fills: DataFrame, numeric: bool) -> DataFrame:
    """Fills with a row for every column of every upload, those of uploads without a valid row included."""
    columns = unpivot_profile(prof).where((F.col("type") == "numeric") == F.lit(numeric)).select("upload_id", "column_name", "type")
    empty = F.lit(0.0) if numeric else F.when(F.col("type") == "categorical", F.lit(UNSPECIFIED))
    return columns.join(fills.drop("type"), ["upload_id", "column_name"], "left").select(
        "upload_id", "column_name", F.coalesce("fill_value", empty).alias("fill_value"), F.coalesce("n_filled", F.lit(0)).cast("long").alias("n_filled"))


def impute_median(lines: DataFrame) -> DataFrame:
    """Exact median fill value and gap count per (upload, numeric column), over valid rows."""
    prof = column_profile(lines).checkpoint()  # a row per upload
    return _for_all_columns(prof, column_fills(valid_rows(lines, prof), ("numeric",)).withColumnRenamed("median", "fill_value"), True)


def approx_median_impute(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median fill value from a mergeable quantile sketch (rank error about 1/accuracy)."""
    prof = column_profile(lines).checkpoint()
    cells = _long_cells(valid_rows(lines, prof), LEDGER_VALUE_COLUMNS).where(F.col("type") == "numeric")
    out = cells.groupBy("upload_id", "column_name").agg(
        F.percentile_approx(F.col("num"), F.lit(0.5), F.lit(accuracy)).alias("m"),
        F.sum(F.when(~F.col("present"), 1).otherwise(0)).cast("long").alias("n_filled"))
    return _for_all_columns(prof, out.select("upload_id", "column_name", F.col("m").alias("fill_value"), "n_filled"), True)


def _mode_value(raw: Column, typ: Column, day: Column, present: Column) -> Column:
    """The value a cell contributes to its column's mode: trimmed text, or the ISO date."""
    return F.when(typ == "date", F.date_format(day, "yyyy-MM-dd")).otherwise(F.when(present, trim_ws(raw)))


def impute_mode(lines: DataFrame) -> DataFrame:
    """Most frequent value (smallest on ties) and gap count per (upload, categorical or date column)."""
    prof = column_profile(lines).checkpoint()
    return _for_all_columns(prof, column_fills(valid_rows(lines, prof), ("date", "categorical")).withColumnRenamed("mode", "fill_value"), False)


def basic_clean_rows(lines: DataFrame) -> DataFrame:
    """Drop all-null rows, keep the first of raw-equal rows, then normalise whitespace in each cell.

    Keeps line_id, upload_id and line_no with the nine cells.
    """
    any_cell = F.lit(False)
    for c in LEDGER_VALUE_COLUMNS:
        any_cell = any_cell | F.col(c).isNotNull()
    firsts = first_of_duplicates(lines.where(any_cell))
    return firsts.select("line_id", "upload_id", "line_no", *[normalize_ws(c).alias(c) for c in LEDGER_VALUE_COLUMNS])


def basic_clean(lines: DataFrame) -> DataFrame:
    return basic_clean_rows(lines).drop("line_no")


def clean_uploads(lines: DataFrame, prof: DataFrame | None = None) -> DataFrame:
    """Cleaned ledger rows, one per surviving line.

    Steps per upload: infer column types; drop rows with a present cell
    failing its type; coerce numbers (to plain decimal text) and dates
    ('yyyy-MM-dd'); trim labels; fill numeric gaps with the exact median and
    the others with the mode; then keep the first of rows that became equal.
    Fill values come from the valid rows before de-duplication. ``prof`` is the
    rows' column profile, if it is known already.
    """
    typed = with_upload_types(lines, prof).checkpoint()
    return _clean_valid(typed.where(row_is_valid()))


def _clean_valid(valid: DataFrame) -> DataFrame:
    fills = column_fills(valid).select("upload_id", "column_name", F.coalesce(plain_number(F.col("median")), "mode").alias("fill"))
    fill_wide = fills.groupBy("upload_id").agg(*[
        F.max(F.when(F.col("column_name") == c, F.col("fill"))).alias(f"fill_{c}") for c in LEDGER_VALUE_COLUMNS])
    joined = join_upload_facts(valid, valid.groupBy("upload_id").agg(last_slice()).join(fill_wide, "upload_id", "left"))
    outs, imputed = [], []
    for c in LEDGER_VALUE_COLUMNS:
        typ = F.col(f"type_{c}")
        value = (F.when(typ == "numeric", plain_number(F.col(f"_nv_{c}")))
                 .when(typ == "date", F.date_format(F.col(f"_dv_{c}"), "yyyy-MM-dd"))
                 .otherwise(F.when(F.col(f"_p_{c}"), trim_ws(c))))
        gap = F.col(f"has_{c}") & ~F.col(f"_p_{c}")
        outs.append(F.when(gap, F.col(f"fill_{c}")).otherwise(value).alias(c))
        imputed.append(F.when(gap, 1).otherwise(0))
    filled = joined.select("line_id", "upload_id", "line_no", *outs, sum(imputed).cast("int").alias("n_imputed"))
    dedup = filled.groupBy("upload_id", *LEDGER_VALUE_COLUMNS).agg(
        F.min(F.struct("line_no", "line_id", "n_imputed")).alias("first"))
    return dedup.select(F.col("first.line_id").alias("line_id"), "upload_id",
                        F.col("first.line_no").alias("line_no"), *LEDGER_VALUE_COLUMNS)


def cleaning_audit(lines: DataFrame) -> DataFrame:
    """Per upload: invalid rows, duplicates, imputed and trimmed cells, with one message per count."""
    typed = with_upload_types(lines, column_profile(lines)).checkpoint()
    trimmed = sum(F.when(F.col(f"type_{c}") == "categorical",
                         F.when(F.col(c).isNotNull() & (trim_ws(c) != F.col(c)), 1).otherwise(0)).otherwise(0)
                  for c in LEDGER_VALUE_COLUMNS)
    imputed = sum(F.when(F.col(f"has_{c}") & ~F.col(f"_p_{c}"), 1).otherwise(0) for c in LEDGER_VALUE_COLUMNS)
    valid = row_is_valid()
    per = typed.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("n_input"),
        F.sum(F.when(~valid, 1).otherwise(0)).cast("long").alias("invalid_rows"),
        F.sum(F.when(valid, imputed).otherwise(0)).cast("long").alias("imputed_cells"),
        F.sum(trimmed).cast("long").alias("trimmed_cells"))
    cleaned = _clean_valid(typed.where(valid)).groupBy("upload_id").agg(F.count(F.lit(1)).alias("n_output"))
    out = per.join(cleaned, "upload_id", "left").fillna(0, ["n_output"])
    out = out.withColumn("duplicates_removed",
                         (F.col("n_input") - F.col("invalid_rows") - F.col("n_output")).cast("long"))
    msgs = F.array_compact(F.array(
        F.when(F.col("invalid_rows") > 0, F.format_string("Removed %d rows with values that do not fit their column type", "invalid_rows")),
        F.when(F.col("duplicates_removed") > 0, F.format_string("Removed %d duplicate rows", "duplicates_removed")),
        F.when(F.col("imputed_cells") > 0, F.format_string("Filled %d missing cells (median or most frequent value)", "imputed_cells")),
        F.when(F.col("trimmed_cells") > 0, F.format_string("Trimmed whitespace in %d label cells", "trimmed_cells")),
        F.when((F.col("invalid_rows") + F.col("duplicates_removed") + F.col("imputed_cells") + F.col("trimmed_cells")) == 0,
               F.lit("No problems found; the data was already clean")),
        F.format_string("%d of %d rows kept after validation", "n_output", "n_input")))
    return out.select("upload_id", "n_input", "n_output", "invalid_rows", "duplicates_removed",
                      "imputed_cells", "trimmed_cells", msgs.alias("messages"))
