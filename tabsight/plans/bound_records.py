"""Ledger and feedback rows from records whose columns may have any name: CSV files and JSON requests.

Columns are bound by their names first and by what they hold where no name
fits. The binding has one row per source and is joined to whole records in
slices, so one huge source spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsight.functions.cells import is_present, parse_date, parse_number
from tabsight.operators.profile import NUMERIC_SHARE
from tabsight.plans.ranking import join_upload_facts, last_slice
from tabsight.sources.csv_records import bind_roles

ROLE_TO_LEDGER = {"date": "order_date", "region": "region", "category": "category", "product": "product",
                  "revenue": "revenue", "expenses": "cost", "profit": "profit", "loss": "loss", "orders": "units"}
# Names that bind the columns of feedback; the first that fits a column counts.
FEEDBACK_NAMES = {"content": "text|content|comment|review|feedback", "rating": "rating|score", "price": "price"}
READABLE_DATES = 0.5   # share of a column's cells that must be dates where its name doesn't say so


def _bindings(cells: DataFrame) -> DataFrame:
    """Per source: ``_roles`` from ledger role to column, and the columns that feedback names or values point to."""
    present, index = is_present("value"), F.col("column_index")
    columns = cells.groupBy("upload_id", "column_index", "column_name").agg(
        F.count("*").alias("n"), F.count_if(present).alias("n_present"), F.count_if(present & parse_number("value").isNotNull()).alias("n_numeric"),
        F.count_if(present & parse_date("value").isNotNull()).alias("n_dates"))
    # Measures may be written as money here, so the share of readable cells decides.
    numeric = (F.col("n_present") > 0) & (F.col("n_numeric") >= NUMERIC_SHARE * F.col("n_present"))
    columns = columns.withColumn("all_plain_numbers", numeric)
    dated = ~numeric & (F.col("n_dates") >= READABLE_DATES * F.col("n"))
    kind = F.coalesce(*[F.when(F.lower("column_name").rlike(names), name) for name, names in FEEDBACK_NAMES.items()])
    found = columns.groupBy("upload_id").agg(
        F.min(F.when(numeric, index)).alias("_first_number"),
        F.min_by(index, F.when(dated, F.struct(-F.col("n_dates") / F.col("n"), index))).alias("_most_dates"),
        F.min(F.when(~numeric & ~dated & (F.col("n_present") > 0), index)).alias("_first_text"),
        *[F.min(F.when(kind == name, index)).alias(f"_{name}") for name in FEEDBACK_NAMES])
    roles = bind_roles(columns).groupBy("upload_id").agg(F.map_from_entries(F.collect_list(F.struct("role", "column_index"))).alias("_roles"))
    return found.join(roles, "upload_id", "left")


def bound_records(cells: DataFrame, sources: DataFrame) -> DataFrame:
    """Whole records of the given sources with the columns of ``sources``, for :func:`ledger_rows` and :func:`feedback_rows`.

    ``cells`` has upload_id (the source), line_no, column_index, column_name and value.
    """
    cells = cells.checkpoint()
    records = cells.groupBy("upload_id", "line_no").agg(F.map_from_entries(F.collect_list(F.struct("column_index", "value"))).alias("_cells"))
    facts = cells.groupBy("upload_id").agg(last_slice()).join(sources.dropDuplicates(["upload_id"]), "upload_id")
    return join_upload_facts(records, facts.join(_bindings(cells), "upload_id"))


def _cell(*places: Column) -> Column:
    return F.try_element_at("_cells", F.coalesce(*places))


def ledger_rows(records: DataFrame, find_dates: bool = True) -> DataFrame:
    """Ledger-shaped rows, with flags ``_has_profit`` and ``_has_loss`` for sources that have such a column.

    Without a column named like revenue, the first numeric one serves. With
    ``find_dates``, a source without a column named like a date uses the one
    with the most readable dates, if at least half of its cells are.
    """
    def at(role):
        return F.try_element_at("_roles", F.lit(role))

    other = {"revenue": [F.col("_first_number")], "date": [F.col("_most_dates")] if find_dates else []}
    return records.select(
        F.xxhash64("upload_id", "line_no").alias("line_id"), "upload_id", "line_no",
        *[_cell(at(role), *other.get(role, [])).alias(column) for role, column in ROLE_TO_LEDGER.items()],
        *[at(role).isNotNull().alias(f"_has_{role}") for role in ("profit", "loss")])


def feedback_rows(records: DataFrame) -> DataFrame:
    """Feedback-shaped rows; without a column named like a text, the first that holds neither numbers nor dates serves.

    Sources with none of a text, a rating and a price have no rows.
    """
    text = F.coalesce("_content", "_first_text")
    return records.where(F.coalesce(text, "_rating", "_price").isNotNull()).select(
        F.xxhash64("upload_id", "line_no").alias("feedback_id"), "upload_id", "line_no", _cell(text).alias("content"),
        _cell(F.col("_rating")).try_cast("bigint").alias("rating"), _cell(F.col("_price")).try_cast("double").alias("price"))
