"""One sales table from ledger uploads of every format: split rows, CSV files and JSON requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsight.functions.cells import parse_date, trimmed_or_null
from tabsight.operators.kpis import metric_columns
from tabsight.plans.bound_records import bound_records, ledger_rows
from tabsight.plans.ranking import join_upload_facts, last_slice
from tabsight.sources.csv_records import csv_scan_raw
from tabsight.sources.requests import ANALYZE_ROUTE, scan_requests
from tabsight.sources.tables import LEDGER_LABEL_COLUMNS

MEASURES = ["revenue", "expenses", "profit", "loss", "orders"]


def _sales(rows: DataFrame, format_name: str) -> DataFrame:
    """The common columns from ledger-shaped rows with their flags ``_has_profit`` and ``_has_loss``."""
    measures = metric_columns()
    return rows.select(F.lit(format_name).alias("format"), F.col("source_id"), F.col("record_no").cast("long").alias("record_no"), "upload_id",
                       parse_date("order_date").alias("order_day"), *[trimmed_or_null(c).alias(c) for c in LEDGER_LABEL_COLUMNS],
                       *[measures[m].alias(m) for m in MEASURES])


def _bound_rows(cells: DataFrame, sources: DataFrame) -> DataFrame:
    """Ledger-shaped rows of the given sources, their columns chosen by role."""
    return ledger_rows(bound_records(cells, sources), find_dates=False).withColumnsRenamed({"upload_id": "source_id", "line_no": "record_no"})


def unify_sales_records(uploads: DataFrame, lines: DataFrame, csv_lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Every record of every ledger upload with common dates, labels and measures.

    ``source_id`` is the upload, or the request for JSON; ``record_no`` is the
    row's line_id, its line in the file, or its position in the request. Columns
    of CSV files and JSON records are found by name; where none is named like
    revenue, the first numeric column serves. Equal records all stay.
    """
    def ledgers(format_name):
        return uploads.where((F.col("kind") == "ledger") & (F.col("format") == format_name)).select("upload_id").distinct()

    flags = lines.groupBy("upload_id").agg((F.count("profit") > 0).alias("_has_profit"), (F.count("loss") > 0).alias("_has_loss"), last_slice())
    rows = join_upload_facts(lines, flags.join(ledgers("rows"), "upload_id", "left_semi")).withColumns(
        {"source_id": F.col("upload_id"), "record_no": F.col("line_id")})
    files = _bound_rows(csv_scan_raw(csv_lines), ledgers("csv")).withColumn("upload_id", F.col("source_id"))

    bodies = requests.where(F.col("route") == ANALYZE_ROUTE).join(ledgers("json"), "upload_id", "left_semi")
    cells = scan_requests(bodies).where("record_index is not null").select(
        F.col("request_id").alias("upload_id"), F.col("record_index").alias("line_no"), F.posexplode("cells").alias("column_index", "column_name", "value"))
    sent = bodies.select(F.col("request_id").alias("source_id"), "upload_id")
    records = _bound_rows(cells, sent.select(F.col("source_id").alias("upload_id"))).join(sent, "source_id")
    return _sales(rows, "rows").unionByName(_sales(files, "csv")).unionByName(_sales(records, "json"))
