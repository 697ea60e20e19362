"""Token ids in fixed-width bit-packed blocks, written in document order and read back at random."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Ids in a block, give or take the last document: a block is what a reader loads at once.
BLOCK_IDS = 2 ** 18
# Words whose ids a Python worker keeps at most before it starts anew.
CACHED_WORDS = 1_000_000


def _spread(bits: int) -> list[tuple[int, int, int]]:
    """Which bytes each of eight neighbouring ids lies in: id, byte, and how far the id is shifted right there."""
    return [(i, byte, 8 * byte - i * bits) for i in range(8) for byte in range(i * bits // 8, (i * bits + bits - 1) // 8 + 1)]


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Each id in ``bits`` bits, lowest bit first, without gaps. Eight ids fill ``bits`` bytes, so they are packed by columns."""
    groups = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    groups.reshape(-1)[:len(ids)] = ids
    packed = np.zeros((len(groups), bits), np.uint8)
    for i, byte, shift in _spread(bits):
        packed[:, byte] |= (groups[:, i] >> shift if shift >= 0 else groups[:, i] << -shift).astype(np.uint8)
    return packed.tobytes()[:-(-len(ids) * bits // 8)]


def unpack(packed: bytes, bits: int, start: int, end: int) -> np.ndarray:
    """Ids ``start`` to ``end`` of a packed block, without reading the others."""
    first, last = start // 8, -(-end // 8)
    span = packed[first * bits:last * bits]
    groups = np.frombuffer(span.ljust((last - first) * bits, b"\0"), np.uint8).reshape(-1, bits)
    ids = np.zeros((len(groups), 8), np.uint64)
    for i, byte, shift in _spread(bits):
        part = groups[:, byte].astype(np.uint64)
        ids[:, i] |= part << shift if shift >= 0 else part >> -shift
    ids &= np.uint64((1 << bits) - 1)
    return ids.reshape(-1)[start - 8 * first:end - 8 * first].astype("<u4")


class WordEncoder:
    """Ids by a tokenizer that drops white space, so that words met before can be looked up."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        """Encode the words as one text and tell their ids apart by position."""
        found = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        ids, at = np.array(found.ids, "<u4"), np.array([start for start, _ in found.offsets], np.int64)
        starts = np.cumsum([0, *(len(word) + 1 for word in words)])
        cuts = np.searchsorted(at, starts)
        for word, a, b in zip(words, cuts, cuts[1:]):
            self.known[word] = ids[a:b].tobytes()

    def __call__(self, text: str) -> np.ndarray:
        words = text.replace("\n", " ").replace("\t", " ").split(" ")
        if new := [word for word in set(words) if word not in self.known]:
            if len(self.known) + len(new) > CACHED_WORDS:
                self.known.clear()
                new = list(set(words))
            self._learn(new)
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4")


@lru_cache(maxsize=1)
def worker_encoder(tokenizer_json: str) -> WordEncoder:
    """An encoder that later tasks of the same Python worker find with all it has looked up."""
    return WordEncoder(tokenizer_json)


def write_packed(docs: DataFrame, path: str, tokenizer_json: str, end_id: int,
                 id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode all texts and write their ids, each text followed by ``end_id``, in ascending id order.

    ``tokenizer_json`` is the content of a tokenizer file whose tokenizer drops
    white space. The width is the fewest bits that hold its vocabulary. Every
    row of the written Parquet table is a block of whole documents: ``part``
    and ``start`` (position in the part) give its place, ``doc_ids`` and
    ``offsets`` those of its documents, ``ids`` the packed ids. Parts are ranges
    of ids in ascending order; tasks that are lost are simply written again.

    Null texts are empty and hold only the end id. Null ids come first; rows
    that share an id follow each other in the order of a hash of their texts.
    """
    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = worker_encoder(tokenizer_json)
        bits = max(1, (encode.tokenizer.get_vocab_size() - 1).bit_length())
        part, start = TaskContext.get().partitionId(), 0
        ids, texts, offsets = [], [], [0]

        def block():
            nonlocal ids, texts, offsets, start
            row = {"part": [part], "start": [start], "bits": [bits], "doc_ids": [ids], "offsets": [offsets],
                   "ids": [pack(np.concatenate(texts), bits)]}
            start += offsets[-1]
            ids, texts, offsets = [], [], [0]
            return pa.RecordBatch.from_pydict(row, schema=pa.schema(
                {"part": pa.int32(), "start": pa.int64(), "bits": pa.int32(), "doc_ids": pa.list_(pa.int64()),
                 "offsets": pa.list_(pa.int64()), "ids": pa.binary()}))

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                found = np.append(encode(text.as_py() or ""), np.uint32(end_id))
                ids.append(doc_id.as_py())
                texts.append(found)
                offsets.append(offsets[-1] + len(found))
                if offsets[-1] >= BLOCK_IDS:
                    yield block()
        if ids:
            yield block()

    keyed = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("key"))
    (keyed.repartitionByRange("id", "key").sortWithinPartitions("id", "key")  # the driver samples keys, not texts
     .drop("key")
     .mapInArrow(build_blocks, "part int, start long, bits int, doc_ids array<long>, offsets array<long>, ids binary")
     .write.parquet(path))


def read_packed(spark: SparkSession, path: str) -> DataFrame:
    """Every written document with its place among all ids: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``ids_crc32`` is the unsigned CRC-32 of the ids as little-endian 32-bit integers.
    """
    blocks = spark.read.parquet(path)
    sizes = blocks.groupBy("part").agg(F.sum(F.col("offsets")[F.size("offsets") - 1]).alias("n"))  # a row per written part
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                offsets = row["offsets"]
                ids = unpack(row["ids"], row["bits"], 0, offsets[-1])
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(offsets, offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * len(sums), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                     pa.array([row["start"] + a for a in offsets[:-1]], pa.int64()),
                     pa.array(np.diff(offsets), pa.int64()), pa.array(sums, pa.int64())],
                    ["part", "doc_id", "start", "n_tokens", "ids_crc32"])

    found = blocks.mapInArrow(digests, "part int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return found.join(bases, "part").select("doc_id", (F.col("start") + F.col("base")).alias("start"), "n_tokens", "ids_crc32")


def read_ids(spark: SparkSession, path: str, doc_ids: list[int]) -> dict[int, list[int]]:
    """The ids of a few chosen documents, unpacked from their blocks alone."""
    wanted = F.array(*(F.lit(i).cast("long") for i in doc_ids))
    found = {}
    for row in spark.read.parquet(path).where(F.arrays_overlap("doc_ids", wanted)).toLocalIterator():
        for doc_id, a, b in zip(row.doc_ids, row.offsets, row.offsets[1:]):
            if doc_id in doc_ids:
                found[doc_id] = unpack(row.ids, row.bits, a, b).tolist()
    return found
