"""Line-first cleaning: lines that break a rule go, then documents that lost too much text."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tabsight.llm.shared import map_texts

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
NO_LETTER = re.compile(r"[\W\d_]")

# Phrases of page furniture in lower case, and what separates the entries of a menu.
BOILERPLATE = ("cookie", "javascript", "lorem ipsum", "terms of use", "terms of service", "privacy policy", "all rights reserved",
               "sign up", "log in", "subscribe to", "click here", "read more", "share this", "back to top", "skip to content")
MENU_MARKS = re.compile(r"\s[|»›•·>/]\s")
SENTENCE_ENDS = tuple(".!?:;…。！？\"'”’»)")


def split_words(text: str) -> list[str]:
    """Runs without ASCII white space; bytes split at just that."""
    return list(map(bytes.decode, text.encode("utf-8", "replace").split()))


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules; the defaults suit web prose in European languages."""

    max_symbol_words: float = 0.1   # share of a line's words that hold one of # * $ % & | < >
    max_shouted_words: float = 0.5  # share of a line's words written in capitals
    menu_marks: int = 2             # separators that make a line a menu
    long_line_words: int = 8        # a line of so many words is prose even without a mark at its end
    boilerplate_words: int = 40     # a line with a phrase of page furniture for every so many words, or in fewer, is boilerplate
    min_letters: float = 0.5        # share of letters among a line's characters in words
    min_kept: float = 0.6           # share of its characters in words that a document has to keep


def line_passes(line: str, words: list[str], rules: LineRules) -> bool:
    """Whether a line reads as prose: no menu, boilerplate, symbols or shouting, and sentence punctuation if short."""
    if len(words) < rules.long_line_words and not line.rstrip(SPACES).endswith(SENTENCE_ENDS):
        return False
    if any(mark in line for mark in SYMBOLS):
        if sum(any(mark in word for mark in SYMBOLS) for word in words) > rules.max_symbol_words * len(words):
            return False
    if len(MENU_MARKS.findall(line)) >= rules.menu_marks:
        return False
    if len(words) > 3 and sum(map(str.isupper, words)) > rules.max_shouted_words * len(words):
        return False
    if len(line) - len(NO_LETTER.findall(line)) < rules.min_letters * sum(map(len, words)):
        return False
    small = line.lower()
    phrases = sum(map(small.count, BOILERPLATE))
    return not phrases or phrases * rules.boilerplate_words < len(words)


def words_in_repeats(words: list[str], window: int = 5) -> int:
    """Words that lie in a run of ``window`` words found at least twice in the text, its first copy included."""
    if len(words) <= window:
        return 0
    seen: dict[str, int] = {}
    ids = np.fromiter((seen.setdefault(word, len(seen)) for word in words), np.int64, len(words))
    keys, most = ids, len(seen)
    for step in range(1, window):
        if int(keys.max() + 1) * most >= 2 ** 62:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys[:-1] * most + ids[step:]
    order = np.argsort(keys, kind="stable")
    equal = keys[order[1:]] == keys[order[:-1]]
    repeated = np.zeros(len(keys), bool)
    repeated[order[1:][equal]] = repeated[order[:-1][equal]] = True
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, np.flatnonzero(repeated), 1)
    np.add.at(covered, np.flatnonzero(repeated) + window, -1)
    return int(np.count_nonzero(np.cumsum(covered[:-1])))


def clean_text(text: str, rules: LineRules = LineRules()) -> tuple[str, int, int]:
    """The text without failing lines, and how many characters in words it had and kept."""
    lines, total, left = [], 0, 0
    for line in text.split("\n"):
        words = split_words(line)
        size = sum(map(len, words))
        total += size
        if not words or line_passes(line, words, rules):
            lines.append(line)
            left += size
    return "\n".join(lines), total, left


def clean_documents(docs: DataFrame, rules: LineRules = LineRules(),
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's measures, verdict and cleaned text.

    Words are runs without ASCII white space. ``n_words`` counts them,
    ``word_chars`` their characters, ``n_symbols`` the symbols, ``n_dup_lines``
    the lines with a word that equal an earlier line and ``n_repeat_words`` the
    words in repeated five-word runs. ``base_failed``: fewer than ten words, or
    over a fifth of them in repeats. ``kept``: not failed, and its lines that
    pass the rules hold enough of its text. ``clean_text``: those lines. Null and
    empty texts have no words and fail; every row is judged by itself.
    """
    def build():
        def judge(text: str) -> tuple:
            words = split_words(text)
            lines = [line for line in text.split("\n") if line.strip(SPACES)]
            repeats = words_in_repeats(words)
            failed = len(words) < 10 or 100 * repeats > 20 * len(words)
            cleaned, total, left = clean_text(text, rules)
            return (len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeats,
                    failed, not failed and left >= rules.min_kept * total, cleaned)
        return judge

    return map_texts(docs, text_column, build, {
        "n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
        "base_failed": "boolean", "kept": "boolean", "clean_text": "string"}, [id_column])
