"""Near-duplicate vectors by an exact range join over cells around pivots."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsight.llm.shared import forest_links, linked_groups, merge_pairs, stored

PIVOTS = 8
BLOCK_ROWS = 8192
_SLACK = 1e-9  # for rounding, on distances between unit vectors


def unit_rows(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A list column of equal lengths as rows of length 1, in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # keeps very large and very small components apart from the limits of doubles
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def near_vectors(vectors: DataFrame, min_cosine: float = 0.9, pivots: int = PIVOTS, block_rows: int = BLOCK_ROWS,
                 id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """For each vector, how many others are within ``min_cosine``, and the smallest id that such links reach.

    Cosines become distances between unit vectors, a metric. Each vector's home
    is the cell of its nearest pivot. By the triangle inequality, two vectors
    within distance r whose homes differ lie at most 2r further from the other's
    pivot than from their own, so a vector also visits every cell for which
    that holds, and cells are joined independently without missing a pair.
    Inside a cell, blocks of home vectors meet blocks of all its vectors, one
    task each, so no cell is too large for memory. A task returns counts and a
    spanning forest, never pairs. Equal vectors are compared once.

    Returns id, ``n_links``, ``component_id`` and ``kept`` (whether the vector
    is the first of its group). Vectors that are null, empty or zero or hold
    null or non-finite components link with nothing, nor do vectors of
    different lengths. Rows that share an id are counted one by one.
    """
    reach = float(np.sqrt(2 - 2 * min_cosine)) + _SLACK
    vector = F.col(vector_column).cast("array<double>")
    usable = (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col(id_column).alias("id"), F.when(F.coalesce(usable, F.lit(False)), F.col(vector_column)).alias("vector"))
    distinct = stored(rows.where("vector is not null and id is not null").groupBy("vector")
                      .agg(F.min("id").cast("long").alias("rep"), F.count("*").alias("copies")), "distinct-vectors")
    # A fixed number of vectors, spread by hash, serve as pivots; those of each length are compared among themselves.
    chosen: dict[int, list] = {}
    for row in distinct.orderBy(F.xxhash64("rep")).select("vector").limit(pivots).collect():
        chosen.setdefault(len(row.vector), []).append(row.vector)
    centres = {size: unit_rows(pa.array(found, pa.list_(pa.float64()))) for size, found in chosen.items()}

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column("vector").offsets.to_numpy())
            homes, cells = np.zeros(len(sizes), np.int32), [[0]] * len(sizes)
            for size in np.unique(sizes):
                if size in centres:
                    at = np.flatnonzero(sizes == size)
                    cosines = unit_rows(batch.column("vector").take(pa.array(at))) @ centres[size].T
                    away = np.sqrt(np.maximum(2 - 2 * cosines, 0))
                    visits = away <= away.min(axis=1, keepdims=True) + 2 * reach
                    homes[at] = away.argmin(axis=1)
                    for i, row in zip(at, visits):
                        cells[i] = np.flatnonzero(row).tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("rep"), batch.column("copies"), batch.column("vector"), pa.array(sizes, pa.int32()),
                 pa.array(homes), pa.array(cells, pa.list_(pa.int32()))], ["rep", "copies", "vector", "size", "home", "cells"])

    kind = distinct.schema["vector"].dataType.simpleString()
    placed = distinct.mapInArrow(assign, f"rep long, copies long, vector {kind}, size int, home int, cells array<int>")
    placed = stored(placed, "placed-vectors")
    members = placed.withColumn("cell", F.explode("cells")).withColumn("is_home", F.col("cell") == F.col("home")).drop("cells", "home")
    blocks = (members.groupBy("size", "cell").agg(F.count_if("is_home").alias("homes"), F.count("*").alias("all"))
              .select("size", "cell", F.ceil(F.col("homes") / block_rows).alias("home_blocks"), F.ceil(F.col("all") / block_rows).alias("all_blocks")))
    members = members.join(blocks, ["size", "cell"]).where("home_blocks > 0").withColumn("h", F.xxhash64("rep"))
    key = ["size", "cell", "home_block", "all_block"]
    as_home = (members.where("is_home").withColumn("home_block", F.pmod("h", "home_blocks"))
               .withColumn("all_block", F.explode(F.sequence(F.lit(0), F.col("all_blocks") - 1))))
    as_any = (members.withColumn("all_block", F.pmod("h", "all_blocks"))
              .withColumn("home_block", F.explode(F.sequence(F.lit(0), F.col("home_blocks") - 1))))
    met = as_home.select(*key, "rep", "copies", "vector", F.lit(True).alias("asks")).union(
        as_any.select(*key, "rep", "copies", "vector", F.lit(False)))

    def compare(table: pa.Table) -> pa.Table:
        ids, copies, asks = table["rep"].to_numpy(), table["copies"].to_numpy(), table["asks"].to_numpy()
        left, right = np.flatnonzero(asks), np.flatnonzero(~asks)
        units, parent, totals = unit_rows(table["vector"]), np.arange(len(ids)), np.zeros(len(ids), np.int64)
        others = np.ascontiguousarray(units[right])
        for at in range(0, len(left), 512):
            rows = left[at:at + 512]
            i, j = np.nonzero(units[rows] @ others.T >= min_cosine)
            totals[rows] = np.bincount(i, copies[right[j]], len(rows))
            merge_pairs(parent, rows[i], right[j])
        below, roots = forest_links(parent, ids)
        return pa.table({"a": np.concatenate((ids[left], below)), "b": np.concatenate((ids[left], roots)),
                         "n": np.concatenate((totals[left], np.zeros(len(below), np.int64)))})

    found = stored(met.groupBy(*key).applyInArrow(compare, "a long, b long, n long"), "vector-links")
    counts = found.groupBy(F.col("a").alias("rep")).agg(F.sum("n").alias("n"))
    groups = linked_groups(found.select("a", "b"))
    named = (distinct.join(counts, "rep", "left").join(groups, F.col("rep") == F.col("id"), "left")
             .select("vector", F.coalesce("component", "rep").alias("component"), (F.coalesce("n", "copies") - 1).alias("n")))
    component = F.coalesce("component", F.col("id").cast("long"))
    return (rows.join(named, "vector", "left")
            .select(F.col("id").alias(id_column), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(False)).alias("kept")))
