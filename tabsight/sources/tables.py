"""Declared schemas and readers for the service's input tables.

Tables are read with their declared schema (no inference) so that a scan reads
only the columns a job needs and fails fast on drift. ``base`` is the folder
holding one ``<name>.parquet`` per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.session import checkpoint_root

# The nine value cells of a ledger row, in upload column order.
LEDGER_VALUE_COLUMNS = ["order_date", "region", "category", "product",
                        "revenue", "cost", "profit", "loss", "units"]
LEDGER_NUMERIC_CANDIDATES = ["revenue", "cost", "profit", "loss", "units"]
LEDGER_LABEL_COLUMNS = ["region", "category", "product"]

SCHEMAS = {
    "uploads": "upload_id BIGINT, file_name STRING, kind STRING, format STRING, "
               "uploaded_at TIMESTAMP_NTZ, header STRING",
    "ledger_rows": "line_id BIGINT, upload_id BIGINT, line_no BIGINT, received_at TIMESTAMP_NTZ, "
                   + ", ".join(f"{c} STRING" for c in LEDGER_VALUE_COLUMNS),
    "feedback": "feedback_id BIGINT, upload_id BIGINT, line_no BIGINT, submitted_at TIMESTAMP_NTZ, "
                "content STRING, rating BIGINT, price DOUBLE, product STRING, channel STRING",
    "feedback_labels": "feedback_id BIGINT, label STRING, labeled_at TIMESTAMP_NTZ, annotator STRING",
    "csv_lines": "upload_id BIGINT, line_no BIGINT, body STRING",
    "api_requests": "request_id BIGINT, received_at TIMESTAMP_NTZ, route STRING, upload_id BIGINT, body STRING",
    "sentiment_lexicon": "term STRING, polarity INT",
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The table with its declared schema; also makes sure the session has a checkpoint folder."""
    checkpoint_root(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def ledger_lines(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """Ledger rows with redelivered copies collapsed: one row per line_id.

    Copies are equal in every column, so distinct rows are enough; that is a
    hash aggregate with map-side partial de-duplication, below which filters
    move to the scan. ``columns`` names the value cells to read (default: all).
    """
    return (read_table(spark, base, "ledger_rows")
            .select("line_id", "upload_id", "line_no", *(columns or LEDGER_VALUE_COLUMNS)).distinct())


def lexicon(spark: SparkSession, base: str) -> DataFrame:
    """The sentiment word list, trimmed and lower-cased, one polarity per term."""
    lex = read_table(spark, base, "sentiment_lexicon")
    return (lex.select(F.lower(F.trim("term")).alias("term"), F.col("polarity").cast("int").alias("polarity"))
               .where(F.col("term").isNotNull() & F.col("polarity").isNotNull())
               .groupBy("term").agg(F.max("polarity").alias("polarity")))
