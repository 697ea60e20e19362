"""Fill-in-the-middle training texts: a text's middle moves behind its end, between marks, and back."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsight.llm.shared import map_texts

PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


class Marks(NamedTuple):
    """Strings set before the three parts of a text. None may begin the way one of them ends."""

    prefix: bytes = b"<P>"
    suffix: bytes = b"<S>"
    middle: bytes = b"<M>"


def unit_ends(data: np.ndarray) -> np.ndarray:
    """Where the units of a UTF-8 text end: each word with the white space before it, and white space at the end."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    ends = np.flatnonzero(~space & np.append(space[1:], True)) + 1
    return np.append(ends, len(data)) if len(data) and space[-1] else ends


def rotate(data: bytearray, start: int, middle: int, end: int) -> None:
    """Exchange two neighbouring blocks in place: reverse each, then both together."""
    for a, b in ((start, middle), (middle, end), (start, end)):
        data[a:b] = data[a:b][::-1]


def move_middle(text: bytes, start: int, end: int, form: str, marks: Marks = Marks()) -> bytes:
    """Mark the parts of a text whose middle lies from ``start`` to ``end`` and exchange them as ``form`` says."""
    data = bytearray(text)
    for at, mark in ((end, marks.suffix), (start, marks.middle), (0, marks.prefix)):
        data[at:at] = mark
    middle = len(marks.prefix) + start
    suffix = middle + len(marks.middle) + end - start
    rotate(data, middle if form == PREFIX_FIRST else 0, suffix, len(data))
    return bytes(data)


def restore_middle(moved: bytes, form: str, marks: Marks = Marks()) -> bytes:
    """The text that :func:`move_middle` was given."""
    data = bytearray(moved)
    first, second = (marks.suffix, marks.middle) if form == PREFIX_FIRST else (marks.suffix, marks.prefix)
    rotate(data, data.index(first), data.index(second), len(data))
    for mark in marks:
        at = data.index(mark)
        del data[at:at + len(mark)]
    return bytes(data)


def move_middles(docs: DataFrame, percent: int = 50, suffix_first_percent: int = 80, seed: int = 42, marks: Marks = Marks(),
                 id_column: str = "doc_id", text_column: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Each document as a fill-in-the-middle text, or plain.

    ``percent`` of the documents are transformed, ``suffix_first_percent`` of
    these with the suffix first. Form and cuts follow from the seed and the
    document's id alone, so a lost task gives the same texts again. Cuts lie
    between words. Returns the id, the columns in ``keep``, ``n`` (units of the
    text), ``form``, the lengths ``prefix_chars`` and ``middle_chars`` (null if
    plain) and ``output``.

    Null and empty texts and those that hold a mark stay plain. Repeated rows are
    transformed alike; rows without an id share one choice of form and cuts.
    Columns in ``keep`` that are named like a result give way to it.
    """
    if any(b.startswith(a[i:]) for a in marks for b in marks for i in range(1, len(a))):
        raise ValueError("a mark begins the way a mark ends")

    def build():
        def move(text: str, digest: str) -> tuple:
            data = text.encode()
            flat = np.frombuffer(data, np.uint8)
            ends = np.append(0, unit_ends(flat))
            first, second, chance, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
            if not data or chance % 100 >= percent or any(mark in data for mark in marks):
                return len(ends) - 1, PLAIN, None, None, text
            start, end = sorted(int(ends[x % len(ends)]) for x in (first, second))
            form = SUFFIX_FIRST if order % 100 < suffix_first_percent else PREFIX_FIRST
            chars = (flat & 0xC0) != 0x80  # the first byte of each code point
            return (len(ends) - 1, form, int(chars[:start].sum()), int(chars[start:end].sum()),
                    move_middle(data, start, end, form, marks).decode())
        return move

    fields = {"n": "long", "form": "string", "prefix_chars": "long", "middle_chars": "long", "output": "string"}
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    return map_texts(docs, text_column, build, fields, [id_column, *keep], (digest,))


def restore_texts(moved: DataFrame, marks: Marks = Marks()) -> DataFrame:
    """What :func:`move_middles` returned, with the original text rebuilt from ``output`` and ``form`` as ``restored``."""
    def build():
        return lambda text, form: (text if form == PLAIN else restore_middle(text.encode(), form, marks).decode(),)

    return map_texts(moved, "output", build, {"restored": "string"}, moved.columns, (F.col("form"),))
