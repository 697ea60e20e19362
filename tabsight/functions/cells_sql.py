"""The cell rules of :mod:`tabsight.functions.cells` written as DuckDB SQL fragments.

Used to state reference SQL for the jobs; every fragment takes a SQL
expression and returns a SQL expression.
"""

from __future__ import annotations

from tabsight.functions.cells import (BARE_YEAR, DECIMAL_LITERAL, ISO_DATE_OR_TIMESTAMP, MONTH_NAME_DAY_YEAR,
                                      MONTH_SLASH_DAY_YEAR, WS_CHAR, WS_RUN, YEAR_MONTH, YEAR_SLASH_MONTH_DAY)

VALUE_COLUMNS = ["order_date", "region", "category", "product", "revenue", "cost", "profit", "loss", "units"]
NUMERIC_CANDIDATES = ["revenue", "cost", "profit", "loss", "units"]

# Ledger rows with redelivered copies collapsed (copies are identical).
LINES_CTE = "lines AS (SELECT DISTINCT * FROM ledger_rows)"


def trim(x: str) -> str:
    return f"regexp_replace({x}, '^{WS_RUN}|{WS_RUN}$', '', 'g')"


def norm(x: str) -> str:
    return f"regexp_replace(regexp_replace({x}, '{WS_RUN}', ' ', 'g'), '^ | $', '', 'g')"


def blank(x: str) -> str:
    return f"({x} IS NULL OR {trim(x)} = '')"


def present(x: str) -> str:
    return f"NOT {blank(x)}"


def number(x: str) -> str:
    s = f"regexp_replace({x}, '[$,%]|{WS_CHAR}', '', 'g')"
    return (f"(CASE WHEN regexp_full_match({s}, '{DECIMAL_LITERAL}') AND isfinite(TRY_CAST({s} AS DOUBLE)) "
            f"THEN TRY_CAST({s} AS DOUBLE) END)")


def number_or_zero(x: str) -> str:
    return f"coalesce({number(x)}, 0.0)"


def date(x: str) -> str:
    t = trim(x)
    d = (f"CAST(CASE WHEN regexp_full_match({t}, '{ISO_DATE_OR_TIMESTAMP}') THEN try_strptime(substr({t}, 1, 10), '%Y-%m-%d') "
         f"WHEN regexp_full_match({t}, '{YEAR_SLASH_MONTH_DAY}') THEN try_strptime({t}, '%Y/%m/%d') "
         f"WHEN regexp_full_match({t}, '{MONTH_SLASH_DAY_YEAR}') THEN try_strptime({t}, '%m/%d/%Y') "
         f"WHEN regexp_full_match({t}, '{MONTH_NAME_DAY_YEAR}') THEN try_strptime({t}, '%b %d, %Y') "
         f"WHEN regexp_full_match({t}, '{YEAR_MONTH}') THEN try_strptime({t}, '%Y-%m') END AS DATE)")
    return f"(CASE WHEN {d} >= DATE '0001-01-01' THEN {d} END)"


def bare_year(x: str) -> str:
    return f"regexp_full_match({trim(x)}, '{BARE_YEAR}')"


def label_or_null(x: str) -> str:
    return f"(CASE WHEN {x} IS NOT NULL AND {trim(x)} <> '' THEN {trim(x)} END)"


def round_half_away(x: str, digits: int) -> str:
    """Round half away from zero on the decimal text of a double, as Spark's round does."""
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 10)), {digits}) AS DOUBLE)"


def letter_tokens(x: str) -> str:
    return f"regexp_extract_all(lower(coalesce({x}, '')), '\\p{{L}}+')"


def space_tokens(x: str) -> str:
    n = norm(f"lower({x})")
    return f"(CASE WHEN {x} IS NULL OR {n} = '' THEN []::VARCHAR[] ELSE string_split({n}, ' ') END)"


def sentiment_cte(source: str = "feedback") -> str:
    """scored(feedback_id, upload_id, content, ..., net, sentiment, confidence) from the lexicon."""
    return f"""
lex AS (SELECT lower(trim(term)) AS term, max(polarity) AS polarity FROM sentiment_lexicon GROUP BY 1),
toks AS (SELECT feedback_id, unnest({letter_tokens('content')}) AS tok FROM {source}),
nets AS (SELECT t.feedback_id, sum(l.polarity) AS net FROM toks t JOIN lex l ON t.tok = l.term GROUP BY 1),
scored AS (
  SELECT f.*, CAST(coalesce(n.net, 0) AS INTEGER) AS net,
         CASE WHEN {blank('f.content')} THEN 'NEUTRAL' WHEN coalesce(n.net, 0) < 0 THEN 'NEGATIVE' ELSE 'POSITIVE' END
           AS sentiment,
         CASE WHEN {blank('f.content')} THEN NULL ELSE 1.0 / (1.0 + exp(-abs(coalesce(n.net, 0)))) END AS confidence
  FROM {source} f LEFT JOIN nets n USING (feedback_id))"""
