"""Helpers shared by the training-data operators: per-text Arrow passes, stored tables and linked groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsight.session import checkpoint_root, scratch_path

ARROW_TYPES = {"long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string(),
               "binary": pa.binary(), "array<int>": pa.list_(pa.int32())}
# Characters of text whose results a Python worker holds at a time, the last text aside.
OUT_CHARS = 2 ** 21


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back, so later steps don't repeat it."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_texts(docs: DataFrame, text_column: str, build: Callable[[], Callable[..., tuple]], fields: dict[str, str],
              keep: list[str], given: tuple[Column, ...] = ()) -> DataFrame:
    """The columns in ``keep`` and what a function finds in each text; a null text counts as empty.

    ``build`` runs once in each task and returns the function, so models and
    vocabularies load on the executor. The function gets the text and the values
    of the expressions in ``given``. ``fields`` names its results and their types,
    in order; they replace kept columns of the same names. Results leave the
    worker as soon as they come from ``OUT_CHARS`` characters of text.
    """
    keep = [column for column in keep if column not in fields]
    types = [ARROW_TYPES[kind] for kind in fields.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = build()
        for batch in batches:
            kept, (texts, *values) = batch.columns[:len(keep)], batch.columns[len(keep):]
            start, chars, rows = 0, 0, []
            for at, text in enumerate(texts, 1):
                text = text.as_py() or ""
                rows.append(measure(text, *(column[at - 1].as_py() for column in values)))
                chars += len(text)
                if chars >= OUT_CHARS or at == len(texts):
                    found = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
                    yield pa.RecordBatch.from_arrays([*(column.slice(start, at - start) for column in kept), *found], [*keep, *fields])
                    start, chars, rows = at, 0, []

    schema = ", ".join([*(f"`{name}` {docs.schema[name].dataType.simpleString()}" for name in keep),
                        *(f"`{name}` {kind}" for name, kind in fields.items())])
    given = [column.alias(f"_given{i}") for i, column in enumerate(given)]
    return docs.select(*keep, F.col(text_column).cast("string").alias("_text"), *given).mapInArrow(run, schema)


def find_roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """The root above each node in a forest held as parent indices."""
    top = parent[nodes]
    while not np.array_equal(up := parent[top], top):
        top = up
    return top


def merge_pairs(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of all index pairs at once; smaller indices stay roots."""
    while len(a):
        a, b = find_roots(parent, a), find_roots(parent, b)
        differ = a != b
        a, b = a[differ], b[differ]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))


def forest_links(parent: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One (id, root id) link for each node below a root: as connected as all pairs, but linear in size."""
    roots = find_roots(parent, np.arange(len(parent)))
    below = np.flatnonzero(roots != np.arange(len(parent)))
    return ids[below], ids[roots[below]]


def linked_groups(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id.

    ``links`` has long columns ``a`` and ``b``. Every round points the larger
    neighbours, then the smaller ones, of each id at its smallest neighbour,
    until all links of a group meet in one id. A round is a few aggregations
    and joins whose hot ids are pre-aggregated or split, and is checkpointed,
    so that a lost executor repeats one round at most. Returns ``id`` and
    ``component``; ids without links to others are absent.
    """
    checkpoint_root(links.sparkSession)

    def state(edges: DataFrame):
        return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before, now = None, state(edges)
    while now != before:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        edges = (large.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                               F.col("m").alias("b")).distinct().checkpoint())
        before, now = now, state(edges)
    return (edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
            .union(edges.select("b", "b").distinct()))
