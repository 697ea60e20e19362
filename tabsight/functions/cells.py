"""Column expressions that read raw, user-typed cells.

Every function here maps a ``Column`` to a ``Column``; nothing collects or
loops in Python, so all of it stays inside whole-stage code generation.

The same rules are used everywhere a cell is read:

* whitespace is Unicode White_Space plus NUL and the four ASCII separators
  U+001C to U+001F (Java's ``\\s`` misses most of these);
* a number is a finite decimal literal once ``$``, ``,``, ``%`` and all
  whitespace are removed;
* a date is one of a fixed list of formats naming a real calendar day, in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One whitespace character: Unicode White_Space, NUL and U+001C-U+001F.
# Written with \x{...} escapes, which both Java regex and RE2 understand.
WS_CHAR = (
    r"[\x{0}\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
WS_RUN = WS_CHAR + "+"
# The same runs for Java regex only: printable ASCII is ruled out first, so most characters take one comparison.
FAST_WS_RUN = rf"[[^!-~]&&{WS_CHAR}]+"
# The same characters as a string, for functions that take sets instead of patterns and are several times faster.
WS_CHARS = "".join(map(chr, [0, *range(0x9, 0xE), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                             0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))

# A finite decimal literal: optional sign, digits, optional fraction, optional exponent.
DECIMAL_LITERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_LITERAL = r"^[+-]?[0-9]+$"

# Accepted date layouts (the cell is trimmed first).
ISO_DATE_OR_TIMESTAMP = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$"
)
YEAR_SLASH_MONTH_DAY = r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$"
MONTH_SLASH_DAY_YEAR = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
MONTH_NAME_DAY_YEAR = r"^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4})$"
YEAR_MONTH = r"^([0-9]{4})-([0-9]{2})$"
BARE_YEAR = r"^[0-9]{4}$"
# How any of these layouts begins, which few other cells do, and dates of year 0, which can be read but name no real day.
DATE_START = r"^([0-9]{4}[-/]|[0-9]{1,2}/|[A-Za-z]{3} )"
YEAR_ZERO = r"^0000[-/]|[/ ]0000$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_ws(c: str | Column) -> Column:
    """Runs of whitespace become one space; the ends are trimmed. Null stays null."""
    return F.btrim(F.regexp_replace(col_of(c), FAST_WS_RUN, " "))


def trim_ws(c: str | Column) -> Column:
    """Whitespace removed at both ends only; inner spacing is kept."""
    return F.btrim(col_of(c), F.lit(WS_CHARS))


def is_blank(c: str | Column) -> Column:
    """True for null, empty or whitespace-only cells."""
    x = col_of(c)
    return x.isNull() | (trim_ws(x) == F.lit(""))


def is_present(c: str | Column) -> Column:
    return ~is_blank(c)


def trimmed_or_null(c: str | Column) -> Column:
    """The trimmed cell, or null when it is null or blank."""
    t = trim_ws(c)
    return F.when(t != F.lit(""), t)


def parse_number(c: str | Column) -> Column:
    """DOUBLE from a money or count cell; null when missing or unreadable.

    '$1,200.50' -> 1200.5, '12%' -> 12, 'n/a', 'NaN', 'inf', '(300)' -> null.
    """
    stripped = F.translate(col_of(c), "$,%" + WS_CHARS, "")
    value = F.when(stripped.rlike(DECIMAL_LITERAL), stripped.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def number_or_zero(c: str | Column) -> Column:
    return F.coalesce(parse_number(c), F.lit(0.0))


def plain_number(value: Column) -> Column:
    """A DOUBLE as decimal text without an exponent: 1.2E7 -> '12000000', 0.5 -> '0.5'.

    Numbers that 38 digits can't hold, or that are too small for 12 decimals, keep their exponent.
    """
    exact = value.try_cast("decimal(38,12)")
    digits = F.regexp_replace(exact.cast("string"), r"\.?0+$", "")
    zero = F.when(value == 0, F.lit("0"))
    return F.coalesce(zero, F.when(exact.cast("double") == value, digits), value.cast("string"))


def _try_date(text: Column, fmt: str) -> Column:
    return F.call_function("try_to_date", text, F.lit(fmt))


def parse_date(c: str | Column) -> Column:
    """DATE from a mixed-format date cell; null unless it names a real calendar day.

    Each layout is guarded by its regex and read strictly,
    so '2024-02-30' and '0000-01-01' are null and bare numbers never match.
    """
    t = trim_ws(c)
    day = (F.when(t.rlike(ISO_DATE_OR_TIMESTAMP), F.substring(t, 1, 10).try_cast("date"))
            .when(t.rlike(YEAR_SLASH_MONTH_DAY), F.translate(t, "/", "-").try_cast("date"))
            .when(t.rlike(MONTH_SLASH_DAY_YEAR), _try_date(t, "M/d/yyyy"))
            .when(t.rlike(MONTH_NAME_DAY_YEAR), _try_date(t, "MMM d, yyyy"))
            .when(t.rlike(YEAR_MONTH), t.try_cast("date")))
    return F.when(t.rlike(DATE_START) & ~t.rlike(YEAR_ZERO), day)


def month_label(day: Column) -> Column:
    """'yyyy-MM' of a date."""
    return F.date_format(day, "yyyy-MM")


def month_ordinal(day: Column) -> Column:
    """year * 12 + month - 1, so consecutive months differ by one."""
    return (F.year(day) * 12 + F.month(day) - 1).cast("long")
