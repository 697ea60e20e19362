"""Language identification by the rank order of a text's most frequent letter groups."""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabsight.llm.shared import map_texts

PROFILE_SIZE = 400
UNKNOWN = "und"
_BITS = 21  # of a code point; three fit a 64-bit key
_SPACE = 32


@lru_cache
def letter_table(kinds: str = "LM") -> np.ndarray:
    """For each code point, whether it is a letter or, by default, a mark that belongs to one."""
    return np.fromiter((unicodedata.category(chr(c))[0] in kinds for c in range(0x110000)), bool, 0x110000)


def letter_groups(text: str, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of all groups of one to three letters, word ends included."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4").astype(np.int64)
    codes = np.concatenate(([_SPACE], np.where(letters[codes], codes, _SPACE), [_SPACE]))
    codes = codes[np.append(True, (codes[1:] != _SPACE) | (codes[:-1] != _SPACE))]
    pairs = codes[:-1] << _BITS | codes[1:]
    triples = pairs[:-1] << _BITS | codes[2:]
    return np.unique(np.concatenate((codes[codes != _SPACE], pairs, triples)), return_counts=True)


def learn_profiles(docs: DataFrame, lang_column: str = "lang", text_column: str = "text",
                   size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """The ``size`` most frequent letter groups of each language, most frequent first.

    All texts with a language are counted. Tasks add up their counts before
    anything is shuffled, and only the profiles, which have a fixed size for
    each language, reach the driver. Null languages and texts are skipped.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, totals = letter_table(), defaultdict(list)

        def merged(parts):
            keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
            return keys, np.bincount(at, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                totals[lang].append(letter_groups(text.as_py(), letters))
                if len(totals[lang]) >= 500:
                    totals[lang] = [merged(totals[lang])]
        for lang, parts in totals.items():
            keys, counts = merged(parts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()), pa.array(keys), pa.array(counts)],
                                             ["lang", "key", "n"])

    labelled = docs.select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text")).dropna()
    counts = labelled.mapInArrow(count, "lang string, key long, n long").groupBy("lang", "key").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "key"))
    top = counts.select("lang", "key", rank.alias("rank")).where(F.col("rank") <= size)
    profiles = defaultdict(list)
    for row in sorted(top.collect()):
        profiles[row.lang].append((row.rank, row.key))
    return {lang: [key for _, key in sorted(ranked)] for lang, ranked in profiles.items()}


class ProfileRanker:
    """Compares texts with language profiles by out-of-place distance."""

    def __init__(self, profiles: dict[str, list[int]], size: int = PROFILE_SIZE):
        self.marks = ~letter_table("L")  # what may not stand alone, such as the invisible marks of emoji
        self.letters, self.size, self.languages = letter_table(), size, sorted(profiles)
        self.known = np.array(sorted({key for keys in profiles.values() for key in keys}), np.int64)
        # Rank of every known group in every language; twice the size marks one that the profile lacks.
        self.ranks = np.full((len(self.languages), len(self.known) + 1), 2 * size)
        for row, lang in enumerate(self.languages):
            self.ranks[row, np.searchsorted(self.known, profiles[lang])] = np.arange(len(profiles[lang]))

    def __call__(self, text: str) -> tuple[str, float]:
        """The nearest language, the first by name among equals, and 1 minus its distance as a share of the largest."""
        keys, counts = letter_groups(text, self.letters)
        if not self.languages or self.marks[keys[keys < 1 << _BITS]].all():
            return UNKNOWN, 0.0
        keys = keys[np.lexsort((keys, -counts))[:self.size]]
        at = np.searchsorted(self.known, keys)
        at = np.where(self.known[np.minimum(at, len(self.known) - 1)] == keys, at, len(self.known))
        ranks = self.ranks[:, at]
        distance = np.where(ranks < self.size, np.abs(ranks - np.arange(len(keys))), self.size).sum(axis=1)
        best = int(distance.argmin())
        return self.languages[best], float(1 - distance[best] / (self.size * len(keys)))


def identify_languages(docs: DataFrame, profiles: dict[str, list[int]], size: int = PROFILE_SIZE,
                       text_column: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Each document's language by its text alone: the columns in ``keep``, ``lang_pred`` and ``score`` (0 to 1).

    A text that is null or has no letters is ``und`` with score 0, and so is
    every text when there are no profiles. Each row is judged by itself.
    """
    return map_texts(docs, text_column, lambda: ProfileRanker(profiles, size), {"lang_pred": "string", "score": "double"}, [*keep])
