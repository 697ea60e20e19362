"""Personal data in texts, also behind look-alike letters, spelled digits and written-out signs."""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right

from pyspark.sql import DataFrame

from tabsight.llm.shared import map_texts

KINDS = ("email", "ip", "card", "phone")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Letters and digits that look like ASCII ones: Cyrillic and Greek, beside the full-width forms.
LOOKALIKES = {
    "а": "a", "с": "c", "е": "e", "һ": "h", "і": "i", "ј": "j", "о": "o", "р": "p", "ѕ": "s", "у": "y", "х": "x",
    "А": "A", "В": "B", "С": "C", "Е": "E", "Н": "H", "І": "I", "К": "K", "М": "M", "О": "O", "Р": "P", "Т": "T", "Х": "X",
    "α": "a", "ι": "i", "ν": "v", "ο": "o", "ρ": "p", "Α": "A", "Β": "B", "Ε": "E", "Ο": "O", "Ρ": "P", "Τ": "T",
    # Dots, hyphens and spaces that look like the plain ones, and characters without width.
    "\u2024": ".", "\u3002": ".", "\u2010": "-", "\u2011": "-", "\u2013": "-", "\u00a0": " ",
    "\u200b": "", "\u200c": "", "\u200d": "", "\u2060": "",
}
LOOKALIKES |= {chr(0xFF01 + i): chr(0x21 + i) for i in range(94)}

# Digits in English, German, French and Spanish.
SPELLED_DIGITS = {
    "zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
    "null": "0", "eins": "1", "zwei": "2", "drei": "3", "vier": "4", "fünf": "5", "sechs": "6", "sieben": "7", "acht": "8", "neun": "9",
    "zéro": "0", "un": "1", "deux": "2", "trois": "3", "quatre": "4", "cinq": "5", "sept": "7", "huit": "8", "neuf": "9",
    "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4", "cinco": "5", "seis": "6", "siete": "7", "ocho": "8", "nueve": "9",
}
_DIGIT = "(?:" + "|".join(sorted(SPELLED_DIGITS, key=len, reverse=True)) + ")"
_SIGN = r"(?:plus|dot|point|punkt|punto|dash|minus|hyphen)"
_GAP = r"[\s,.()-]"
# A run of spelled digits, written-out signs and plain numbers, at least two of them; what belongs to an address's name is left alone.
_ITEM = rf"(?:[0-9]++|{_DIGIT}|{_SIGN})(?!\w|[\w.%+-]{{0,64}}+@)"
_SPELLED = re.compile(rf"(?<!\w){_ITEM}(?:{_GAP}++{_ITEM})++", re.I)
# What a text in lower case must match to hold such a run with a word in it.
_SPELLED_HINT = re.compile(rf"(?:[0-9]|(?<!\w)(?:{_DIGIT}|{_SIGN})){_GAP}++(?:{_DIGIT}|{_SIGN})(?!\w)|(?<!\w)(?:{_DIGIT}|{_SIGN}){_GAP}++[0-9]")
_SPELLED_PART = re.compile(r"[^\W\d_]+|[0-9]+|[\s,]+")
_SIGNS = {"plus": "+", "dot": ".", "point": ".", "punkt": ".", "punto": ".", "dash": "-", "minus": "-", "hyphen": "-"}

# Signs in brackets, written out or not, between any two words or numbers.
_BRACKETED = re.compile(r"(?<=\w)\s*+[\[({<]\s*+(?:(@|at|arroba)|\.|dot|punkt|punto|point)\s*+[\])}>]\s*+(?=\w)", re.I)
# Written-out signs in addresses: in brackets anywhere, or bare between words where the dot is written out too.
_AT = r"\s*[\[({<]\s*(?:at|arroba)\s*[\])}>]\s*"
_DOT = r"\s*[\[({<]\s*(?:dot|punkt|punto|point)\s*[\])}>]\s*"
_NAME, _LABEL = r"[A-Za-z0-9._%+-]{1,64}", r"[A-Za-z0-9-]{1,63}"
_WRITTEN = re.compile(
    rf"(?<![A-Za-z0-9._%+-]){_NAME}(?:(?:{_DOT}|\s+dot\s+){_NAME}){{0,3}}?"
    rf"(?:(?:{_AT}|@){_LABEL}(?:(?:{_DOT}|\s+dot\s+|\.){_LABEL}){{1,5}}|\s+(?:at|arroba)\s+{_LABEL}(?:(?:{_DOT}|\s+(?:dot|punto|punkt)\s+){_LABEL}){{1,5}})", re.I)
_WRITTEN_SIGN = re.compile(rf"({_AT}|\s+(?:at|arroba)\s+)|({_DOT}|\s+(?:dot|punto|punkt)\s+)", re.I)
_WRITTEN_HINT = re.compile(r"dot|punkt|punto|point|at\s*[\])}>]|arroba")
_LOOKALIKE = re.compile("[" + "".join(map(re.escape, LOOKALIKES)) + "]")


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a card number."""
    doubled = "0246813579"
    return sum(int(doubled[int(d)] if i % 2 else d) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """Identifiers written plainly, by kind and position; matches that fail their check are dropped."""
    found = []
    used = seen = 0
    if "@" in text:
        for match in _DOMAIN.finditer(text):
            at = match.start()
            seen = max(seen, used)
            head = text[seen:at]
            start = seen + len(head.rstrip(_LOCAL))
            if start < at:
                found.append(("email", start, match.end()))
                used = match.end()
            seen = at + 1
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 13:
            digits = match[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *match.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def _is_number(part: str) -> bool:
    return len(part) > 1 and part.isdigit()


def normalised(text: str, joined: bool = False) -> tuple[str, list[int], list[tuple[int, int, bool]]] | None:
    """The text with disguises undone, and a map back, or nothing if there are none.

    The map is a list of segment starts in the new text and, for each, its
    span in the source and whether it was copied as it is. The transducers run
    one after another; each works on what the one before it wrote. Single
    digits are put together to numbers; with ``joined``, longer numbers behind a
    spelled digit are too, as in "one 92 dot one 68".
    """
    def undo_letters(source):
        for m in _LOOKALIKE.finditer(source):
            yield m.start(), m.end(), LOOKALIKES[m[0]]

    def undo_brackets(source):
        for m in _BRACKETED.finditer(source):
            yield m.start(), m.end(), "@" if m[1] else "."

    def undo_digits(source):
        for run in _SPELLED.finditer(source) if _SPELLED_HINT.search(source.lower()) else ():
            parts = [(m.start(), m.end(), m[0].lower()) for m in _SPELLED_PART.finditer(source, *run.span())]
            spelled = False
            for i, (start, end, part) in enumerate(parts):
                if part in SPELLED_DIGITS or part in _SIGNS:
                    spelled = spelled or part in SPELLED_DIGITS
                    yield start, end, SPELLED_DIGITS.get(part) or _SIGNS[part]
                elif not part.isdigit() and 0 < i < len(parts) - 1:
                    before, after = parts[i - 1][2], parts[i + 1][2]
                    if before in _SIGNS or after in _SIGNS or spelled and (joined or not (_is_number(before) or _is_number(after))):
                        yield start, end, ""
                    elif before in SPELLED_DIGITS or after in SPELLED_DIGITS:
                        yield start, end, " "

    def undo_signs(source):
        if _WRITTEN_HINT.search(source.lower()):
            for address in _WRITTEN.finditer(source):
                for m in _WRITTEN_SIGN.finditer(source, *address.span()):
                    yield m.start(), m.end(), "@" if m[1] else "."

    segments = None
    for undo in (undo_letters, undo_brackets, undo_digits, undo_signs):
        edits = list(undo(text))
        if edits:
            written, made, at = [], [], 0
            for start, end, new in [*edits, (len(text), len(text), "")]:
                for piece, a, b, copied in ((text[at:start], at, start, True), (new, start, end, False)):
                    if piece:
                        made.append((a, b, copied))
                        written.append(piece)
                at = end
            text = "".join(written)
            starts = [0]
            for piece in written[:-1]:
                starts.append(starts[-1] + len(piece))
            segments = [*(segments or []), (starts, made)]
    return (text, segments) if segments else None


def source_span(segments, start: int, end: int) -> tuple[int, int]:
    """Map a span of the normalised text back through every transducer to source positions."""
    for starts, made in reversed(segments):
        i, j = bisect_right(starts, start) - 1, bisect_right(starts, end - 1) - 1
        start = made[i][0] + (start - starts[i] if made[i][2] else 0)
        end = made[j][0] + (end - starts[j]) if made[j][2] else made[j][1]
    return start, end


def find_spans(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Plain spans, and those found only once disguises are undone; both by kind, then position.

    A disguised identifier often has a plain fragment, so a hidden span may
    overlap plain ones. It is left out only if a plain one of its kind covers it.
    """
    plain = plain_spans(text)
    hidden: list[tuple[str, int, int]] = []
    if changed := normalised(text):
        readings = [changed]
        if (other := normalised(text, joined=True))[0] != changed[0]:
            readings.append(other)
        taken: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
        for kind, start, end in plain:
            taken[kind].append((start, end))
        mapped = {(kind, *source_span(segments, start, end)) for new, segments in readings for kind, start, end in plain_spans(new)}
        reach = dict.fromkeys(KINDS, 0)
        for kind, start, end in sorted(mapped, key=lambda span: (span[1], -span[2])):
            spans = taken[kind]
            at = bisect_right(spans, (start, len(text)))  # spans of a kind are in order and don't overlap
            if end > reach[kind] and (at == 0 or spans[at - 1][1] < end):
                hidden.append((kind, start, end))
                reach[kind] = end
    order = lambda span: (KINDS.index(span[0]), span[1])
    return sorted(plain, key=order), sorted(hidden, key=order)


def _joined(spans) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in each text, as source positions.

    Per document: the number of plainly written ones by kind (``n_email``,
    ``n_ip``, ``n_card``, ``n_phone``), the SHA-256 of their spans, all spans
    as ``kind:start:end`` in code points, and ``n_hidden``, the number of
    disguised ones among them. Null and empty texts have none; every row is
    examined by itself, repeated ones too.
    """
    def build():
        def digest(text: str) -> tuple:
            plain, hidden = find_spans(text)
            counts = [sum(kind == span[0] for span in plain) for kind in KINDS]
            both = sorted(plain + hidden, key=lambda span: (KINDS.index(span[0]), span[1]))
            return *counts, hashlib.sha256(_joined(plain).encode()).hexdigest(), _joined(both), len(hidden)
        return digest

    return map_texts(docs, text_column, build, {**{f"n_{kind}": "long" for kind in KINDS}, "base_sha256": "string", "spans": "string",
                                                "n_hidden": "long"}, [id_column])
