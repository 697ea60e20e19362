"""Byte-level BPE by dynamic programming over prefixes, with exact appends and edits."""

from __future__ import annotations

import base64
import hashlib
import math
from array import array
from bisect import bisect_left
from functools import lru_cache
from operator import itemgetter

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame

from tabsight.llm.shared import map_texts

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pieces of text whose ids a Python worker keeps at most before it starts anew; about 85 MB.
CACHED_PIECES = 400_000
# Pairs of neighbouring tokens whose validity it keeps; about 50 MB.
CACHED_PAIRS = 400_000


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file (base64 token and rank per line), read on the driver, as token bytes to id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PrefixEncoder:
    """Encodes byte strings by the unique valid last token of each of their prefixes.

    A sequence of tokens is what BPE gives if and only if each two neighbours
    are what BPE gives for their joined bytes. So the encoding of a prefix ends
    in the one token that may follow the last token of what lies before it.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks), default=1)
        self.follows: dict[int, bool] = {}
        self.halves: dict[int, tuple[int, ...] | None] = {}
        self.endings = ahocorasick.Automaton()  # finds the tokens that end at each byte, here a character each
        for token, rank in ranks.items():
            self.endings.add_word(token.decode("latin-1"), (rank, len(token)))
        self.endings.make_automaton()

    def _merge(self, data: bytes, n_parts: int = 1) -> list[bytes]:
        """BPE by its definition: join the neighbours of lowest rank until none, or only ``n_parts`` parts, are left."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > n_parts:
            rank, at = min((self.ranks.get(a + b, len(self.ranks) + 1), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank > len(self.ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _halves(self, rank: int) -> tuple[int, ...] | None:
        """The two tokens that BPE joins last into this one; none for a byte.

        None if BPE doesn't give this token for its bytes, or joins any of its
        parts in another order than that of their ranks.
        """
        if rank not in self.halves:
            parts = self._merge(self.tokens[rank], 2)
            halves = tuple(self.ranks[part] for part in parts) if len(parts) == 2 else ()
            ordered = len(parts) <= 2 and all(half < rank and self._halves(half) is not None for half in halves)
            self.halves[rank] = halves if ordered else None
        return self.halves[rank]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether BPE leaves two tokens side by side.

        Takes both apart at their common border, the last join first. They stay
        apart unless two parts that met there would have been joined earlier.
        """
        if self._halves(left) is None or self._halves(right) is None:
            tokens = [self.tokens[left], self.tokens[right]]
            return self._merge(b"".join(tokens)) == tokens
        until = math.inf
        while True:
            across = self.ranks.get(self.tokens[left] + self.tokens[right])
            if across is not None and across < until:
                return False
            of_left, of_right = self.halves[left], self.halves[right]
            if of_left and (left > right or not of_right):
                until, left = left, of_left[1]
            elif of_right:  # of equal joins the left one comes first
                until, right = right + 1, of_right[0]
            else:
                return True

    def _judge(self, before: int | None, rank: int, pair: int) -> bool:
        """Whether a token may follow another, or begin a text, remembered under their ranks."""
        if len(self.follows) >= CACHED_PAIRS:
            self.follows.clear()
        token = self.tokens[rank]
        valid = self.follows[pair] = self._merge(token) == [token] if before is None else self._stay_apart(before, rank)
        return valid

    def extend(self, data: bytes, last: list[int]) -> list[int]:
        """Fill in the last token's id of each prefix of ``data`` beyond those that ``last`` holds."""
        known, done = self.follows.get, len(last)
        for end, (rank, size) in self.endings.iter(data.decode("latin-1"), max(0, done - self.longest)):
            if end != done:
                if end < done:  # found already
                    continue
                break
            before = last[end - size] if size <= end else None
            pair = (0 if before is None else before + 1) << 32 | rank
            valid = known(pair)
            if self._judge(before, rank, pair) if valid is None else valid:
                last.append(rank)
                done += 1
        if done < len(data):
            raise ValueError("the vocabulary lacks single bytes")
        return last

    def encode(self, data: bytes) -> list[int]:
        if data in self.ranks:  # a piece that is a token is never split
            return [self.ranks[data]]
        last, end, found = self.extend(data, []), len(data), []
        while end:
            found.append(last[end - 1])
            end -= len(self.tokens[found[-1]])
        return found[::-1]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class TextEncoder:
    """Encodes texts, split into pieces by a pattern; pieces met before are looked up."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.bytes = PrefixEncoder(ranks)
        self.pattern = regex.compile(pattern)
        self.known: dict[str, array] = {}

    def piece(self, text: str) -> array:
        ids = self.known.get(text)
        if ids is None:
            if len(self.known) >= CACHED_PIECES:
                self.known.clear()
            ids = array("i", self.bytes.encode(text.encode("utf-8", "replace")))
            if len(text) < 100:
                self.known[text] = ids
        return ids

    def encode_array(self, text: str) -> array:
        """The ids in four bytes each."""
        ids, known = array("i"), self.known
        for piece in map(itemgetter(0), self.pattern.finditer(text)):
            ids += known.get(piece) or self.piece(piece)
        return ids

    def encode(self, text: str) -> list[int]:
        return self.encode_array(text).tolist()

    def decode(self, ids: list[int]) -> bytes:
        return self.bytes.decode(ids)


@lru_cache(maxsize=1)
def worker_encoder(ranks: frozenset[tuple[bytes, int]]) -> TextEncoder:
    """An encoder that later tasks of the same Python worker find with all it has looked up."""
    return TextEncoder(dict(ranks))


class EditableText:
    """A text with its ids, re-encoded only near each edit; appending is an edit at the end.

    A piece can depend on the two characters after it (white space before a
    word, contractions). So the last piece that ends before an edit is split
    anew, those before it stay, and as soon as a new piece ends behind the edit
    where an old one did, the rest stays too.
    """

    def __init__(self, encoder: TextEncoder, text: str = ""):
        self.encoder, self.text, self.ends, self.pieces = encoder, "", [], []
        self.replace(0, 0, text)

    def replace(self, start: int, end: int, new: str) -> None:
        text = self.text[:start] + new + self.text[end:]
        shift, keep = len(text) - len(self.text), max(0, bisect_left(self.ends, start) - 1)
        at = self.ends[keep - 1] if keep else 0
        ends, pieces, later = self.ends[:keep], self.pieces[:keep], len(self.ends)
        while at < len(text):
            match = self.encoder.pattern.match(text, at)
            at = match.end()
            ends.append(at)
            pieces.append(self.encoder.piece(match[0]))
            old = bisect_left(self.ends, at - shift)
            if at >= start + len(new) and old < len(self.ends) and self.ends[old] == at - shift:
                later = old + 1
                break
        self.text = text
        self.ends = ends + [e + shift for e in self.ends[later:]]
        self.pieces = pieces + self.pieces[later:]

    def append(self, new: str) -> None:
        self.replace(len(self.text), len(self.text), new)

    @property
    def ids(self) -> list[int]:
        return [i for piece in self.pieces for i in piece]


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text_column: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Each document's token ids, without special tokens: the columns in ``keep``, ``ids`` and ``n_tokens``.

    Null and empty texts have no ids. Rows are encoded one by one, repeated ones too.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # fixed by the vocabulary, whatever the input

    def build():
        encoder = worker_encoder(frozenset(shared.value.items()))

        def encode(text: str) -> tuple:
            ids = np.frombuffer(encoder.encode_array(text), np.int32)
            return ids, len(ids)
        return encode

    return map_texts(docs, text_column, build, {"ids": "array<int>", "n_tokens": "long"}, [*keep])


def round_trips(docs: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Digests of each document's ids and of the bytes they decode to, to compare encoders without storing ids.

    ``ids_sha256`` is over the decimal ids joined by one space, ``decoded_sha256``
    over the decoded bytes. Null and empty texts give the digests of nothing.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def build():
        encoder = worker_encoder(frozenset(shared.value.items()))

        def digest(text: str) -> tuple:
            ids = encoder.encode(text)
            return (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                    hashlib.sha256(encoder.decode(ids)).hexdigest())
        return digest

    return map_texts(docs, text_column, build, {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}, [id_column])
