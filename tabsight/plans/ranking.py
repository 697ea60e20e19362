"""Skew-safe positions and order statistics within groups.

A window ``partitionBy(group)`` puts a whole group into one task, and one
upload may hold a third of all rows. The helpers here never do that:

* :func:`row_positions` numbers rows within a group by an order that is
  dense in a sequence column (``line_no`` is a 1-based position). Rows are
  cut into fixed-width chunks of that column; each chunk is numbered with a
  small window, and chunk offsets come from an aggregate of chunk sizes.
* :func:`global_positions` gives every row its position in one global sort
  (range-partitioned, so a hot group spans many tasks) plus per-group start
  offsets.
* :func:`exact_quantiles` finds order statistics by counting values in bins.
* :func:`join_upload_facts` attaches per-upload facts to rows by upload and
  slice of ``line_no``, so that a hot upload spreads over many tasks, also in
  an aggregation that follows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_WIDTH = 1 << 16
BINS_PER_E = 1 << 16   # bins between a number and 2.7 times that number
MAX_SLICES = 1 << 16   # slices of one upload; bounds the copies of its facts however sparse its line numbers are


def _slice() -> Column:
    return F.pmod(F.floor(F.col("line_no") / DEFAULT_CHUNK_WIDTH), F.lit(MAX_SLICES)).cast("int")


def last_slice() -> Column:
    """Aggregate that per-upload facts need for :func:`join_upload_facts`."""
    return F.max(_slice()).alias("_last_slice")


def join_upload_facts(rows: DataFrame, facts: DataFrame) -> DataFrame:
    """Rows (with ``line_no``) joined to the one row of ``facts`` of their upload.

    Facts are repeated once per slice of 65,536 line numbers of the upload.
    """
    sliced = facts.withColumn("_slice", F.explode(F.sequence(F.lit(0), F.col("_last_slice")))).drop("_last_slice")
    return rows.withColumn("_slice", _slice()).join(sliced, ["upload_id", "_slice"]).drop("_slice")


def rows_of_uploads(rows: DataFrame, uploads: DataFrame) -> DataFrame:
    """The rows (with ``line_no``) of the given uploads; a hot upload stays spread over many tasks."""
    return join_upload_facts(rows, rows.groupBy("upload_id").agg(last_slice()).join(uploads, "upload_id", "left_semi"))


def row_positions(df: DataFrame, group_cols: list[str], seq_col: str, tiebreak_col: str,
                  out_col: str = "row_index", chunk_width: int = DEFAULT_CHUNK_WIDTH,
                  groups: DataFrame | None = None) -> DataFrame:
    """Zero-based position of each row within its group, ordered by (seq_col, tiebreak_col).

    Exact for any data; balanced when ``seq_col`` values are roughly dense
    (each chunk of ``chunk_width`` sequence values then holds about that many
    rows). Adds ``out_col`` and ``<out_col>_n`` (the group's row count). With
    ``groups``, rows of other groups are left out.
    """
    chunk = F.floor(F.col(seq_col) / F.lit(chunk_width)).cast("long")
    with_chunk = df.withColumn("_chunk", chunk)
    sizes = with_chunk.groupBy(*group_cols, "_chunk").agg(F.count(F.lit(1)).alias("_chunk_n"))
    if groups is not None:
        sizes = sizes.join(groups, group_cols, "left_semi")
    by_group = Window.partitionBy(*group_cols).orderBy("_chunk")
    offsets = (sizes
               .withColumn("_chunk_offset",
                           F.coalesce(F.sum("_chunk_n").over(by_group.rowsBetween(Window.unboundedPreceding, -1)),
                                      F.lit(0)))
               .withColumn(f"{out_col}_n", F.sum("_chunk_n").over(Window.partitionBy(*group_cols)))
               .drop("_chunk_n"))
    joined = with_chunk.join(offsets, [*group_cols, "_chunk"])
    within = Window.partitionBy(*group_cols, "_chunk").orderBy(seq_col, tiebreak_col)
    return (joined
            .withColumn(out_col, (F.row_number().over(within) - 1 + F.col("_chunk_offset")).cast("long"))
            .drop("_chunk", "_chunk_offset"))


def global_positions(df: DataFrame, group_cols: list[str], order_cols: list[str],
                     num_partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Positions in one global sort by (group_cols, order_cols).

    ``order_cols`` must make the order total (end with a unique key).
    Returns ``(positioned, bounds)``: ``positioned`` adds ``_gpos``;
    ``bounds`` holds one row per group with its first position ``_start``
    and size ``_n``. A row's rank within its group is ``_gpos - _start``.
    The sorted frame is checkpointed so that both outputs see the same
    positions even if a task is re-run.
    """
    spark = df.sparkSession
    n_parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group_cols, *order_cols]
    ranged = (df.repartitionByRange(n_parts, *keys)
                .sortWithinPartitions(*keys)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_local",
                            F.monotonically_increasing_id()
                            - F.shiftleft(F.spark_partition_id().cast("long"), 33))
                .checkpoint(eager=True))
    # One row per partition: a bounded table, safe to broadcast.
    part_sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_part_n"))
    part_offsets = part_sizes.withColumn(
        "_poff",
        F.coalesce(F.sum("_part_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).cast("long")).drop("_part_n")
    positioned = (ranged.join(F.broadcast(part_offsets), "_pid")
                  .withColumn("_gpos", F.col("_poff") + F.col("_local"))
                  .drop("_poff", "_local", "_pid"))
    bounds = positioned.groupBy(*group_cols).agg(F.min("_gpos").alias("_start"),
                                                 F.count(F.lit(1)).alias("_n"))
    return positioned, bounds


def exact_quantiles(counts: DataFrame, group_cols: list[str], value_col: str, quantiles: dict[str, float]) -> DataFrame:
    """Exact quantiles per group by counting, linear interpolation at position q * (n - 1).

    ``counts`` has the rows ``n`` of every distinct value. A group's values are
    cut into bins of about 0.002 percent in width. Running totals over the bins
    tell which of them hold the wanted positions, and only in those the values
    themselves are ranked. So no group is sorted whole, however large it is; its
    bins are limited by the range of its values, not by its rows.
    """
    value, group = F.col(value_col), Window.partitionBy(*group_cols)
    counts = counts.where(value.isNotNull()).withColumn(
        "_bin", (F.signum(value) * F.floor(F.log1p(F.abs(value)) * BINS_PER_E)).cast("long"))
    bins = (counts.groupBy(*group_cols, "_bin").agg(F.sum("n").alias("_in_bin"))
            .withColumn("_n", F.sum("_in_bin").over(group))
            .withColumn("_before", F.sum("_in_bin").over(group.orderBy("_bin")) - F.col("_in_bin")))

    def within(rank: Column, before: str, size: str) -> Column:
        return (rank >= F.col(before)) & (rank < F.col(before) + F.col(size))

    spots = F.array(*[F.struct(F.lit(f"{name}_{end}").alias("name"), rank(F.lit(q) * (F.col("_n") - 1)).cast("long").alias("rank"))
                      for name, q in quantiles.items() for end, rank in (("lo", F.floor), ("hi", F.ceil))])
    chosen = bins.withColumn("_spots", F.filter(spots, lambda s: within(s["rank"], "_before", "_in_bin"))).where(F.size("_spots") > 0)
    ranked = counts.join(chosen, [*group_cols, "_bin"]).withColumn(
        "_upto", F.col("_before") + F.sum("n").over(Window.partitionBy(*group_cols, "_bin").orderBy(value_col)) - F.col("n"))
    found = ranked.select(*group_cols, "_n", value_col, F.explode(F.filter("_spots", lambda s: within(s["rank"], "_upto", "n"))).alias("_spot"))
    ends = {f"{name}_{end}": F.max(F.when(F.col("_spot.name") == f"{name}_{end}", value)) for name in quantiles for end in ("lo", "hi")}
    picked = found.groupBy(*group_cols).agg(F.first("_n").alias("_n"), *[end.alias(name) for name, end in ends.items()])

    def between(name: str, q: float) -> Column:
        position = F.lit(q) * (F.col("_n") - 1)
        low, high = F.col(f"{name}_lo"), F.col(f"{name}_hi")
        return low + (high - low) * (position - F.floor(position))

    return picked.select(*group_cols, *[between(name, q).alias(name) for name, q in quantiles.items()])
