"""Incremental loads: streams over the input tables and idempotent keyed merges.

All streams use Structured Streaming with a checkpoint location, so a
restarted query resumes from its recorded offsets and state:

* :func:`ingest_ledger_rows` de-duplicates redelivered lines with a
  state-store ``dropDuplicates`` on ``line_id`` and appends to a file sink,
  whose commit log makes each micro-batch land exactly once.
* :func:`stream_monthly_revenue` keeps a stateful (month, region)
  aggregate over de-duplicated lines; nothing is dropped for lateness
  because the aggregate state is never expired. Each micro-batch writes the
  full (small) result into its own ``batch_id`` partition, replacing only
  that partition, so a replayed batch rewrites the same files.
* :func:`stream_feedback_sentiment` scores texts as they arrive and appends
  them to a file sink (exactly once per feedback row).
* :class:`LabelStore` merges label batches into a de-duplicated log keyed
  by feedback_id; the current label is derived from the log, so replays
  and batch order do not matter.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.functions.cells import month_label, number_or_zero, parse_date, trim_ws
from tabsight.operators.labels import current_labels
from tabsight.operators.text import with_sentiment
from tabsight.session import scratch_path
from tabsight.sources.tables import SCHEMAS, table_path

UNKNOWN_REGION = "Unknown"
# Enough new files for a micro-batch to keep a cluster busy.
FILES_PER_TRIGGER = 1000


def _stream(spark: SparkSession, base: str, name: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """A file stream over the table: a ``<name>.parquet`` file in ``base``, or files inside such a folder."""
    path = table_path(base, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_trigger)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)  # the table can be in any store that Spark reads
    if hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(hadoop_path).isFile():
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)
    return reader.parquet(path)


def _run_until_caught_up(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_ledger_rows(spark: SparkSession, base: str, out_path: str | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    """Load ledger rows into a table with one row per line_id; safe to stop and restart."""
    out_path = out_path or scratch_path(spark, "ledger_lines")
    checkpoint = checkpoint or f"{out_path}_checkpoint"
    deduped = _stream(spark, base, "ledger_rows").dropDuplicates(["line_id"])
    _run_until_caught_up(deduped.writeStream.format("parquet").option("path", out_path)
                         .option("checkpointLocation", checkpoint).outputMode("append"))
    return spark.read.schema(SCHEMAS["ledger_rows"]).parquet(out_path)


def monthly_revenue_rows(lines: DataFrame) -> DataFrame:
    """(month, region, revenue) per ledger line with a parseable order date."""
    day = parse_date("order_date")
    region = trim_ws("region")
    return lines.select(
        month_label(day).alias("month"),
        F.when(F.col("region").isNull() | (region == ""), F.lit(UNKNOWN_REGION)).otherwise(region).alias("region"),
        number_or_zero("revenue").alias("revenue")).where(F.col("month").isNotNull())


def monthly_revenue(lines: DataFrame) -> DataFrame:
    """The batch form: revenue and rows per (month, region) over de-duplicated lines."""
    return (monthly_revenue_rows(lines.dropDuplicates(["line_id"])).groupBy("month", "region")
            .agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("n_rows")))


def stream_monthly_revenue(spark: SparkSession, base: str, out_path: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    """Revenue and rows per (order month, region), kept current as ledger rows stream in."""
    out_path = out_path or scratch_path(spark, "monthly_revenue")
    checkpoint = checkpoint or f"{out_path}_checkpoint"
    deduped = _stream(spark, base, "ledger_rows").dropDuplicates(["line_id"])
    agg = (monthly_revenue_rows(deduped).groupBy("month", "region")
           .agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("n_rows")))

    def write_snapshot(snapshot: DataFrame, batch_id: int) -> None:
        (snapshot.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(out_path))

    _run_until_caught_up(agg.writeStream.outputMode("complete").foreachBatch(write_snapshot)
                         .option("checkpointLocation", checkpoint))
    return latest_snapshot(spark, out_path)


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    snaps = spark.read.parquet(path)
    last = snaps.agg(F.max("batch_id").alias("batch_id"))
    return snaps.join(last, "batch_id").select("month", "region", "revenue", F.col("n_rows").cast("long"))


def stream_feedback_sentiment(spark: SparkSession, base: str, lexicon: DataFrame, out_path: str | None = None,
                              checkpoint: str | None = None) -> DataFrame:
    """Score feedback texts as they arrive; each feedback_id lands once across restarts."""
    out_path = out_path or scratch_path(spark, "feedback_sentiment")
    checkpoint = checkpoint or f"{out_path}_checkpoint"
    scored = with_sentiment(_stream(spark, base, "feedback").select("feedback_id", "upload_id", "content"), lexicon)
    _run_until_caught_up(scored.select("feedback_id", "upload_id", "sentiment", "net", "confidence")
                         .writeStream.format("parquet").option("path", out_path)
                         .option("checkpointLocation", checkpoint).outputMode("append"))
    return spark.read.schema("feedback_id BIGINT, upload_id BIGINT, sentiment STRING, net INT, confidence DOUBLE"
                             ).parquet(out_path)


class LabelStore:
    """A de-duplicated human-label log keyed by feedback_id, merged batch by batch.

    Each batch lands in its own ``batch_id`` partition holding only rows not
    already in earlier batches; re-applying a batch id replaces just that
    partition, so a replay changes nothing, and the current label (latest
    wins) is computed from the whole log, so batch order does not matter.
    """

    COLUMNS = ["feedback_id", "label", "labeled_at", "annotator"]

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def merge(self, batch: DataFrame, batch_id: int | None = None) -> None:
        """Add a batch; without an id it comes after all batches so far."""
        rows = batch.select(*self.COLUMNS).distinct()
        log = self._log()
        if batch_id is None:
            last = log.agg(F.max("batch_id")).first()[0] if log is not None else None
            batch_id = 0 if last is None else last + 1
        if log is not None:
            earlier = log.where(F.col("batch_id") < batch_id).select(*self.COLUMNS)
            cond = [rows[c].eqNullSafe(earlier[c]) for c in self.COLUMNS]
            rows = rows.join(earlier, cond, "left_anti")
        (rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.path))

    def current(self) -> DataFrame:
        log = self._log()
        if log is None:
            schema = "feedback_id BIGINT, label STRING, labeled_at TIMESTAMP_NTZ, annotator STRING, n_labels BIGINT"
            return self.spark.createDataFrame([], schema)
        return current_labels(log.select(*self.COLUMNS))


def upsert_feedback_labels(spark: SparkSession, base: str, store_path: str | None = None) -> DataFrame:
    """Merge the label log into the keyed label store and return the current label per feedback row."""
    store = LabelStore(spark, store_path or scratch_path(spark, "feedback_labels"))
    store.merge(spark.read.schema(SCHEMAS["feedback_labels"]).parquet(table_path(base, "feedback_labels")))
    return store.current()
