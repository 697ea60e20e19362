"""Near-duplicate documents by 64-bit SimHash, compared exactly in tiles."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsight.llm.shared import forest_links, linked_groups, map_texts, merge_pairs, stored

# Rows of one side of a comparison task, and the fewest sides to deal out, so that small inputs run in parallel too.
SIDE_ROWS = 2 ** 19
LEAST_SIDES = 6
PARTS = 4  # population counts are taken over each 16-bit part of a fingerprint


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash over word shingles: a bit is set where over half the shingles' XXH64 values have it.

    Words are runs without ASCII white space, A-Z in lower case. A text of
    fewer words is one shingle; a text without words has fingerprint 0.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42)
                          for a, b in zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())), np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[at:at + 65536].astype("<u8").view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_column: str, text_column: str) -> DataFrame:
    def build():
        return lambda text: (int(np.uint64(fingerprint(text, shingle_words)).view(np.int64)),)

    return map_texts(docs, text_column, build, {"fingerprint": "long"}, [id_column])


def close_pairs(left: np.ndarray, right: np.ndarray, radius: int):
    """Index pairs (left, right) of 64-bit values differing in at most ``radius`` bits, in blocks.

    Values with equal population counts in all four 16-bit parts form a tile.
    Two values differ in at least as many bits as their counts differ, summed
    over the parts, so tiles further apart than the radius are skipped; the
    rest are compared exactly by exclusive-or and bit counts.
    """
    def tiles(values):
        counts = np.bitwise_count(values.view(np.uint16).reshape(-1, PARTS)).astype(np.int64)
        code = counts @ (17 ** np.arange(PARTS - 1, -1, -1))
        order = np.argsort(code, kind="stable")
        return order, code[order]

    order_l, code_l = tiles(left)
    order_r, code_r = tiles(right)
    left, right = left[order_l], right[order_r]
    steps = np.array([s for s in product(range(-radius, radius + 1), repeat=PARTS - 1) if sum(map(abs, s)) <= radius])
    spare = radius - np.abs(steps).sum(axis=1)
    starts = np.flatnonzero(np.diff(code_l, prepend=-1))
    for start, end in zip(starts, np.append(starts[1:], len(code_l))):
        own = np.array(np.unravel_index(code_l[start], (17,) * PARTS))
        near = own[:-1] + steps
        inside = ((near >= 0) & (near <= 16)).all(axis=1)
        base = near[inside] @ (17 ** np.arange(PARTS - 1, 0, -1))
        low = np.searchsorted(code_r, base + np.maximum(own[-1] - spare[inside], 0))
        high = np.searchsorted(code_r, base + np.minimum(own[-1] + spare[inside], 16), "right")
        spans = [np.arange(a, b) for a, b in zip(low, high) if a < b]
        if not spans:
            continue
        there = np.concatenate(spans)
        others = right[there]
        rows = max(1, 2 ** 20 // len(there))
        for at in range(start, end, rows):
            i, j = np.nonzero(np.bitwise_count(left[at:min(at + rows, end), None] ^ others) <= radius)
            if len(i):
                yield order_l[at + i], order_r[there[j]]


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's fingerprint and the smallest id in its group of near-duplicates.

    Documents link where their fingerprints differ in at most ``max_bits``
    bits; groups are what links connect. Equal fingerprints are compared once.
    The distinct ones are dealt at random to equal sides, and every pair of
    sides is one task of bounded size that returns a spanning forest of the
    links it finds, so a huge group of copies costs no more than its rows.

    Returns id, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.
    Null and blank texts have fingerprint 0 and link like any other; rows that
    share an id are one document; rows with a null id are grouped, but only
    with a component if some row with an id has the same fingerprint.
    """
    prints = stored(fingerprints(docs, shingle_words, id_column, text_column), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min(id_column).cast("long").alias("rep")).where("rep is not null")
    distinct = stored(distinct, "distinct-fingerprints")
    sides = max(LEAST_SIDES, -(-distinct.count() // SIDE_ROWS))
    dealt = (distinct.withColumn("side", F.pmod(F.xxhash64("fingerprint"), F.lit(sides)))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(sides - 1)))))

    def compare(table: pa.Table) -> pa.Table:
        values = table["fingerprint"].to_numpy().view(np.uint64)
        ids, side = table["rep"].to_numpy(), table["side"].to_numpy()
        first = np.flatnonzero(side == side.min())
        second = np.flatnonzero(side == side.max())
        parent = np.arange(len(ids))
        if table["p"][0] == table["q"][0] or side.min() != side.max():
            for i, j in close_pairs(values[first], values[second], max_bits):
                merge_pairs(parent, first[i], second[j])
        a, b = forest_links(parent, ids)
        return pa.table({"a": a, "b": b})

    links = (dealt.select("fingerprint", "rep", "side", F.least("side", "other").alias("p"),
                          F.greatest("side", "other").alias("q"))
             .groupBy("p", "q").applyInArrow(compare, "a long, b long"))
    # Copies of one document under several fingerprints share its id, so links between equal ids need no edge.
    groups = linked_groups(links)
    named = (distinct.join(groups, distinct.rep == groups.id, "left")
             .select("fingerprint", F.coalesce("component", "rep").alias("component_id")))
    return (prints.join(named, "fingerprint", "left")
            .select(id_column, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))
