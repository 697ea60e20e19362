"""Fill-in-the-middle texts against plain slicing, and back."""

import hashlib
import random
import re

import pytest

from tabsight.llm import fill_middle

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " ", "a", " \n a ", "É漢 🙂\x0b ́ x ", "has a <S> mark", "<P", "<", "x " * 20_000]


def by_slices(doc_id, text):
    """Form, lengths and output by their definition."""
    units = UNITS.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or c % 100 >= 50:
        return len(units), "plain", None, None, text
    first, second = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:first], units[first:second], units[second:]))
    form = "spm" if d % 100 < 80 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), form, len(prefix), len(middle), output


def test_equals_slices_and_restores(spark):
    chooser = random.Random(3)
    texts = ODD_TEXTS * 4 + ["".join(chooser.choices("ab  \n\té漢🙂<PSM>", k=chooser.randint(1, 40))) for _ in range(500)]
    rows = [(i, text, "kept") for i, text in enumerate(texts)] + [(None, "no id here", "kept"), (3, "a b c", "again"), (3, "a b c", "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n string")
    found = fill_middle.restore_texts(fill_middle.move_middles(docs, keep=("text", "n"))).collect()
    assert len(found) == len(rows) and {"plain", "spm", "psm"} == {row.form for row in found}
    for row in found:
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output) == by_slices(row.doc_id, row.text or "")
        assert row.restored == (row.text or "")


def test_empty_table_and_ambiguous_marks(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fill_middle.restore_texts(fill_middle.move_middles(docs)).collect() == []
    with pytest.raises(ValueError):
        fill_middle.move_middles(docs, marks=fill_middle.Marks(b"<P>", b"><", b"<M>"))
