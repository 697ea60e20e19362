"""Header CSV output, one folder per upload, with standard quoting, and its read-back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabsight.sources.tables import LEDGER_VALUE_COLUMNS

# Standard CSV: '"' quotes, inner quotes doubled, spaces kept, null and '' as an empty field.
CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "nullValue": "", "emptyValue": "", "lineSep": "\n",
}
READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST"}


def write_upload_csv(lines: DataFrame, path: str, num_partitions: int | None = None) -> None:
    """Write line_id and the nine cells per upload into ``path/upload_id=<id>/``.

    Rows are range-partitioned on (upload_id, line_no, line_id) and sorted
    inside each task, so a large upload is written by many tasks in parallel
    and its part files, read in name order, list rows in file order.
    """
    n = num_partitions or int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    out = (lines.select("upload_id", "line_no", "line_id", *LEDGER_VALUE_COLUMNS)
           .repartitionByRange(n, "upload_id", "line_no", "line_id")
           .sortWithinPartitions("upload_id", "line_no", "line_id")
           .drop("line_no"))
    out.write.mode("errorifexists").options(**CSV_OPTIONS).partitionBy("upload_id").csv(path)


def read_upload_csv(spark: SparkSession, path: str) -> DataFrame:
    schema = "line_id BIGINT, " + ", ".join(f"{c} STRING" for c in LEDGER_VALUE_COLUMNS) + ", upload_id BIGINT"
    df = spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
    return df.select("line_id", "upload_id", *LEDGER_VALUE_COLUMNS)


def round_trip_mismatches(original: DataFrame, back: DataFrame) -> DataFrame:
    """Rows whose read-back cells differ from the written ones ('' is written as an empty field, read as null)."""
    from pyspark.sql import functions as F
    left = original.select("line_id", "upload_id", *[F.when(F.col(c) != "", F.col(c)).alias(c)
                                                     for c in LEDGER_VALUE_COLUMNS])
    cond = [left["line_id"] == back["line_id"]]
    same = F.lit(True)
    for c in ["upload_id", *LEDGER_VALUE_COLUMNS]:
        same = same & left[c].eqNullSafe(back[c])
    return left.join(back, cond, "full_outer").where(~same | left["line_id"].isNull() | back["line_id"].isNull())
