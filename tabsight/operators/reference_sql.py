"""Reference SQL (DuckDB) for the ledger and feedback jobs, over the raw input tables.

Each constant states one job's result independently of the Spark code; the
tests run both and compare.
"""

from __future__ import annotations

from tabsight.functions.cells_sql import (LINES_CTE, NUMERIC_CANDIDATES, VALUE_COLUMNS, blank, date, label_or_null,
                                          norm, number, number_or_zero, present, round_half_away, sentiment_cte,
                                          space_tokens, trim)

_V = VALUE_COLUMNS

NORMALIZE_WHITESPACE_SQL = f"""
SELECT feedback_id, {norm('content')} AS content_clean, {norm('content')} <> content AS changed FROM feedback"""

DROP_EMPTY_ROWS_SQL = f"""
WITH {LINES_CTE}
SELECT line_id, upload_id, line_no, {', '.join(_V)} FROM lines
WHERE {' OR '.join(f"({c} IS NOT NULL AND {c} <> '')" for c in _V)}"""

DROP_DUPLICATE_ROWS_SQL = f"""
WITH {LINES_CTE},
ranked AS (
  SELECT line_id, upload_id, line_no,
         row_number() OVER (PARTITION BY upload_id, {', '.join(_V)} ORDER BY line_no, line_id) AS rn,
         count(*) OVER (PARTITION BY upload_id, {', '.join(_V)}) AS n_copies
  FROM lines)
SELECT line_id, upload_id, line_no, n_copies FROM ranked WHERE rn = 1"""

COERCE_NUMERIC_SQL = f"""
WITH {LINES_CTE}
SELECT line_id, {', '.join(f'{number(c)} AS {c}' for c in NUMERIC_CANDIDATES)} FROM lines"""

COERCE_DATES_SQL = f"""
WITH {LINES_CTE}
SELECT line_id, {date('order_date')} AS order_day FROM lines"""

TRIM_CATEGORICALS_SQL = f"""
WITH {LINES_CTE}
SELECT line_id, {', '.join(f"nullif({trim(c)}, '') AS {c}" for c in ('region', 'category', 'product'))},
       CAST({' + '.join(f"(CASE WHEN {c} IS NOT NULL AND {trim(c)} <> {c} THEN 1 ELSE 0 END)"
                        for c in ('region', 'category', 'product'))} AS INTEGER) AS n_trimmed
FROM lines"""

_CELLS_CTE = f"""
{LINES_CTE},
cells AS (
  SELECT line_id, upload_id, line_no, col AS column_name, raw FROM lines
  UNPIVOT INCLUDE NULLS (raw FOR col IN ({', '.join(_V)}))),
parsed AS (
  SELECT *, {present('raw')} AS is_present,
         {present('raw')} AND {number('raw')} IS NOT NULL AS is_num,
         {present('raw')} AND {date('raw')} IS NOT NULL AS is_date
  FROM cells),
types AS (
  SELECT upload_id, column_name, count(*) FILTER (WHERE is_present) AS n_present,
         count(*) FILTER (WHERE is_num) AS n_numeric, count(*) FILTER (WHERE is_date) AS n_date
  FROM parsed GROUP BY ALL HAVING count(raw) > 0),
typed AS (
  SELECT *, CASE WHEN n_present > 0 AND n_numeric >= 0.8 * n_present THEN 'numeric'
                 WHEN n_present > 0 AND n_date >= 0.75 * n_present THEN 'date' ELSE 'categorical' END AS type
  FROM types),
cell_types AS (
  SELECT p.*, t.type, (NOT p.is_present) OR (t.type = 'numeric' AND p.is_num) OR (t.type = 'date' AND p.is_date)
                      OR t.type = 'categorical' AS fits
  FROM parsed p JOIN typed t USING (upload_id, column_name)),
valid_lines AS (
  SELECT line_id FROM cell_types GROUP BY line_id HAVING bool_and(fits))"""

INFER_COLUMN_TYPES_SQL = f"""
WITH {_CELLS_CTE}
SELECT upload_id, column_name, n_present, n_numeric, n_date, type FROM typed"""

DATASET_OVERVIEW_SQL = f"""
WITH {_CELLS_CTE},
per AS (
  SELECT upload_id, count(DISTINCT line_id) AS n_rows FROM lines GROUP BY 1),
miss AS (
  SELECT upload_id, CAST(count(DISTINCT column_name) AS INTEGER) AS n_columns,
         count(*) FILTER (WHERE NOT is_present) AS missing_cells
  FROM parsed JOIN typed USING (upload_id, column_name) GROUP BY 1)
SELECT upload_id, n_rows, coalesce(n_columns, 0) AS n_columns, coalesce(missing_cells, 0) AS missing_cells,
       100.0 * (n_rows * coalesce(n_columns, 0) - coalesce(missing_cells, 0))
         / greatest(1, n_rows * coalesce(n_columns, 0)) AS completeness_pct
FROM per LEFT JOIN miss USING (upload_id)"""

TYPE_CONSISTENCY_SQL = f"""
WITH {_CELLS_CTE},
scores AS (
  SELECT upload_id, CASE WHEN n_present = 0 THEN 0.0
           ELSE 1.0 - greatest(greatest(n_numeric, n_date), n_present - greatest(n_numeric, n_date)) / n_present
         END AS score
  FROM typed)
SELECT upload_id, CAST(count(*) AS INTEGER) AS n_columns, avg(score) AS inconsistency FROM scores GROUP BY 1"""

UNCLEAN_ROWS_SQL = f"""
WITH {_CELLS_CTE},
ok_lines AS (
  SELECT line_id FROM cell_types GROUP BY line_id HAVING bool_and(is_present AND fits)),
per AS (SELECT upload_id, count(*) AS n_rows FROM lines GROUP BY 1),
dv AS (
  SELECT upload_id, count(*) AS distinct_valid FROM (
    SELECT DISTINCT upload_id, {', '.join(_V)} FROM lines WHERE line_id IN (SELECT line_id FROM ok_lines))
  GROUP BY 1)
SELECT upload_id, n_rows, coalesce(distinct_valid, 0) AS distinct_valid,
       n_rows - coalesce(distinct_valid, 0) AS unclean,
       (n_rows - coalesce(distinct_valid, 0)) / n_rows AS unclean_ratio
FROM per LEFT JOIN dv USING (upload_id)"""

DROP_INVALID_ROWS_SQL = f"""
WITH {_CELLS_CTE}
SELECT line_id, upload_id FROM lines WHERE line_id IN (SELECT line_id FROM valid_lines)"""

IMPUTE_MEDIAN_SQL = f"""
WITH {_CELLS_CTE},
kept AS (SELECT * FROM cell_types WHERE line_id IN (SELECT line_id FROM valid_lines) AND type = 'numeric')
SELECT upload_id, column_name, coalesce(quantile_cont({number('raw')}, 0.5), 0.0) AS fill_value,
       count(*) FILTER (WHERE NOT is_present) AS n_filled
FROM kept GROUP BY 1, 2"""

IMPUTE_MODE_SQL = f"""
WITH {_CELLS_CTE},
kept AS (
  SELECT *, CASE WHEN type = 'date' THEN strftime({date('raw')}, '%Y-%m-%d') ELSE nullif({trim('raw')}, '') END AS v
  FROM cell_types WHERE line_id IN (SELECT line_id FROM valid_lines) AND type <> 'numeric'),
counts AS (SELECT upload_id, column_name, v, count(*) AS n FROM kept WHERE v IS NOT NULL GROUP BY ALL),
best AS (SELECT upload_id, column_name, arg_min(v, (-n, v)) AS mode FROM counts GROUP BY ALL),
gaps AS (SELECT upload_id, column_name, any_value(type) AS type,
                count(*) FILTER (WHERE NOT is_present) AS n_filled FROM kept GROUP BY ALL)
SELECT upload_id, column_name,
       CASE WHEN mode IS NOT NULL THEN mode WHEN type = 'categorical' THEN 'Unspecified' END AS fill_value, n_filled
FROM gaps LEFT JOIN best USING (upload_id, column_name)"""

BASIC_CLEAN_SQL = f"""
WITH {LINES_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY upload_id, {', '.join(_V)} ORDER BY line_no, line_id) AS rn
  FROM lines WHERE {' OR '.join(f'{c} IS NOT NULL' for c in _V)})
SELECT line_id, upload_id, {', '.join(f'{norm(c)} AS {c}' for c in _V)} FROM ranked WHERE rn = 1"""

DIMENSION_VALUES_SQL = f"""
WITH {LINES_CTE}
SELECT DISTINCT upload_id, {trim('region')} AS value FROM lines WHERE region IS NOT NULL AND {trim('region')} <> ''"""

FILTER_DRILL_SQL = f"""
WITH {LINES_CTE}
SELECT line_id, upload_id FROM lines
WHERE coalesce({trim('region')}, '') = 'North' AND coalesce({trim('category')}, '') = 'Beverages'"""

_BREAKDOWN_CTE = f"""
{LINES_CTE},
sums AS (
  SELECT upload_id, CASE WHEN {blank('region')} THEN 'Unknown' ELSE {trim('region')} END AS key,
         sum({number_or_zero('revenue')}) AS "primary", sum({number_or_zero('profit')}) AS secondary
  FROM lines GROUP BY 1, 2),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY upload_id ORDER BY "primary" DESC, key) AS INTEGER) AS rank
  FROM sums)"""

DIMENSION_BREAKDOWN_SQL = f"""
WITH {_BREAKDOWN_CTE}
SELECT upload_id, key, "primary", secondary, rank FROM ranked WHERE rank <= 25"""

BREAKDOWN_SHARE_SQL = f"""
WITH {_BREAKDOWN_CTE},
shown AS (SELECT * FROM ranked WHERE rank <= 25)
SELECT upload_id, key, "primary",
       CAST(CASE WHEN sum("primary") OVER (PARTITION BY upload_id) <> 0
            THEN {round_half_away('100.0 * "primary" / sum("primary") OVER (PARTITION BY upload_id)', 0)} END AS BIGINT)
         AS share_pct
FROM shown"""

MONTHLY_SERIES_SQL = f"""
WITH {LINES_CTE}
SELECT upload_id,
       CASE WHEN {blank('order_date')} THEN 'Unknown'
            WHEN {date('order_date')} IS NOT NULL THEN strftime({date('order_date')}, '%Y-%m')
            WHEN regexp_full_match({trim('order_date')}, '^[0-9]{{4}}$') THEN {trim('order_date')} || '-01'
            ELSE {trim('order_date')} END AS key,
       sum({number_or_zero('revenue')}) AS "primary", sum({number_or_zero('profit')}) AS secondary
FROM lines GROUP BY 1, 2"""

SORTED_ROWS_SQL = f"""
WITH {LINES_CTE},
ranked AS (
  SELECT line_id, upload_id, {number('revenue')} AS value,
         CAST(row_number() OVER (PARTITION BY upload_id ORDER BY {number('revenue')} DESC NULLS LAST, line_no, line_id)
              AS INTEGER) AS rank
  FROM lines)
SELECT line_id, upload_id, rank, value FROM ranked WHERE rank <= 100"""

PREVIEW_ROWS_SQL = f"""
WITH {LINES_CTE},
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY upload_id ORDER BY line_no, line_id) AS INTEGER) AS position
  FROM lines)
SELECT line_id, upload_id, position, {', '.join(_V)} FROM ranked WHERE position <= 5"""

_METRICS_CTE = f"""
{LINES_CTE},
flags AS (SELECT upload_id, count(profit) > 0 AS has_profit, count(loss) > 0 AS has_loss FROM lines GROUP BY 1),
m0 AS (
  SELECT l.*, f.has_profit, f.has_loss, {number_or_zero('l.revenue')} AS rev, {number_or_zero('l.cost')} AS exp,
         {number_or_zero('l.loss')} AS loss_cell, {number_or_zero('l.profit')} AS profit_cell,
         {number_or_zero('l.units')} AS units_num
  FROM lines l JOIN flags f USING (upload_id)),
m1 AS (
  SELECT *, CASE WHEN has_profit THEN profit_cell WHEN has_loss THEN rev - loss_cell ELSE rev - exp END AS prof
  FROM m0),
metrics AS (
  SELECT line_id, upload_id, line_no, order_date, region, category, product, rev AS revenue, exp AS expenses,
         prof AS profit, CASE WHEN has_loss THEN loss_cell ELSE greatest(-prof, 0.0) END AS loss,
         rev AS sales, units_num AS orders
  FROM m1)"""

FINANCIAL_METRICS_SQL = f"""
WITH {_METRICS_CTE}
SELECT line_id, upload_id, revenue, expenses, profit, loss, sales, orders FROM metrics"""


SALES_BY_CATEGORY_SQL = f"""
WITH {_METRICS_CTE},
sums AS (SELECT upload_id, {trim('category')} AS category, sum(sales) AS sales FROM metrics
         WHERE category IS NOT NULL AND {trim('category')} <> '' GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY upload_id ORDER BY sales DESC, category) AS INTEGER) AS rank
           FROM sums)
SELECT upload_id, category, sales, rank FROM ranked WHERE rank <= 12"""

REGIONAL_PERFORMANCE_SQL = f"""
WITH {_METRICS_CTE},
sums AS (SELECT upload_id, {trim('region')} AS region, sum(sales) AS sales, sum(profit) AS profit FROM metrics
         WHERE region IS NOT NULL AND {trim('region')} <> '' GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY upload_id ORDER BY sales DESC, region) AS INTEGER) AS rank
           FROM sums)
SELECT upload_id, region, sales, profit, rank FROM ranked WHERE rank <= 10"""

TOP_PRODUCTS_SQL = f"""
WITH {_METRICS_CTE},
sums AS (SELECT upload_id, {trim('product')} AS product, sum(sales) AS sales, sum(profit) AS profit FROM metrics
         WHERE product IS NOT NULL AND {trim('product')} <> '' GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY upload_id ORDER BY sales DESC, product) AS INTEGER) AS rank
           FROM sums)
SELECT upload_id, product, sales, profit, rank FROM ranked WHERE rank <= 10"""

ALL_UPLOADS_TOP_PRODUCTS_SQL = f"""
WITH {_METRICS_CTE},
sums AS (SELECT {trim('product')} AS product, sum(sales) AS sales, sum(profit) AS profit, count(*) AS n_rows
         FROM metrics WHERE product IS NOT NULL AND {trim('product')} <> '' GROUP BY 1),
ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY sales DESC, product) AS INTEGER) AS rank FROM sums)
SELECT product, sales, profit, n_rows, rank FROM ranked WHERE rank <= 10"""

COMPOSITION_SQL = f"""
WITH {LINES_CTE},
counts AS (SELECT upload_id, {trim('category')} AS label, count(*) AS value FROM lines
           WHERE category IS NOT NULL AND {trim('category')} <> '' GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY upload_id ORDER BY value DESC, label) AS INTEGER) AS rank
           FROM counts)
SELECT upload_id, label, value, rank FROM ranked WHERE rank <= 5"""

DISTRIBUTION_SQL = f"""
WITH {LINES_CTE},
counts AS (SELECT upload_id, {trim('region')} AS category, count(*) AS value FROM lines
           WHERE region IS NOT NULL AND {trim('region')} <> '' GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY upload_id ORDER BY value DESC, category) AS INTEGER) AS rank
           FROM counts)
SELECT upload_id, category, value, rank FROM ranked WHERE rank <= 8"""

_PERIODS_CTE = f"""
{_METRICS_CTE},
withday AS (SELECT *, {date('order_date')} AS day FROM metrics),
modes AS (
  SELECT upload_id, count(*) AS n,
         CASE WHEN count(day) >= 2 THEN CASE WHEN count(DISTINCT year(day) * 12 + month(day) - 1) >= 6
              THEN 'month' ELSE 'year' END ELSE 'position' END AS mode
  FROM withday GROUP BY 1),
pos AS (
  SELECT w.*, m.mode, m.n, row_number() OVER (PARTITION BY w.upload_id ORDER BY line_no, line_id) - 1 AS i,
         least(12, greatest(4, CAST(ceil(m.n / 10.0) AS BIGINT))) AS k
  FROM withday w JOIN modes m USING (upload_id)),
periods AS (
  SELECT *,
    CASE WHEN mode = 'month' THEN strftime(day, '%Y-%m') WHEN mode = 'year' THEN strftime(day, '%Y')
         ELSE 'P' || CAST(i * k // n + 1 AS VARCHAR) END AS period,
    CASE WHEN mode = 'month' THEN CAST(year(day) * 12 + month(day) - 1 AS BIGINT)
         WHEN mode = 'year' THEN CAST(year(day) AS BIGINT) ELSE CAST(i * k // n + 1 AS BIGINT) END AS period_ord
  FROM pos),
psums AS (
  SELECT upload_id, period, period_ord, sum(revenue) AS revenue, sum(expenses) AS expenses, sum(profit) AS profit,
         sum(loss) AS loss, sum(orders) AS orders, count(*) AS n_rows
  FROM periods WHERE period IS NOT NULL GROUP BY 1, 2, 3)"""

CALENDAR_PERIODS_SQL = f"""
WITH {_PERIODS_CTE}
SELECT line_id, upload_id, period, period_ord FROM periods"""

ROW_PERIODS_SQL = f"""
WITH {LINES_CTE},
pos AS (
  SELECT line_id, upload_id, row_number() OVER (PARTITION BY upload_id ORDER BY line_no, line_id) - 1 AS i,
         count(*) OVER (PARTITION BY upload_id) AS n FROM lines),
b AS (SELECT *, CAST(i * least(12, greatest(4, CAST(ceil(n / 10.0) AS BIGINT))) // n + 1 AS INTEGER) AS bucket FROM pos)
SELECT line_id, upload_id, bucket, 'P' || CAST(bucket AS VARCHAR) AS period FROM b"""

PROFIT_LOSS_BY_PERIOD_SQL = f"""
WITH {_PERIODS_CTE}
SELECT upload_id, period, period_ord, profit, loss FROM psums"""

REVENUE_EXPENSES_BY_PERIOD_SQL = f"""
WITH {_PERIODS_CTE}
SELECT upload_id, period, period_ord, revenue, expenses FROM psums"""


def _change_sql(cur: str, prev: str) -> tuple[str, str]:
    moving = f"({prev} <> 0 AND {cur} <> {prev})"
    pct = round_half_away(f"100.0 * ({cur} - {prev}) / abs({prev})", 1)
    return (f"CASE WHEN {moving} THEN {pct} ELSE 0.0 END",
            f"CASE WHEN {moving} AND {pct} > 0 THEN 'up' WHEN {moving} AND {pct} < 0 THEN 'down' ELSE 'neutral' END")


_LAST_TWO_CTE = f"""
{_PERIODS_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY upload_id ORDER BY period_ord DESC) AS rk FROM psums),
last2 AS (
  SELECT upload_id,
         {', '.join(f"max({m}) FILTER (WHERE rk = 1) AS {m}_cur, coalesce(max({m}) FILTER (WHERE rk = 2), "
                    f"max({m}) FILTER (WHERE rk = 1)) AS {m}_prev" for m in ('revenue', 'profit', 'loss', 'orders', 'n_rows'))}
  FROM ranked GROUP BY 1)"""

_pc_rows = " UNION ALL ".join(
    f"SELECT upload_id, '{m}' AS metric, {m}_cur AS cur, {m}_prev AS prev FROM last2"
    for m in ("revenue", "profit", "loss", "orders"))
_c, _t = _change_sql("cur", "prev")
PERIOD_CHANGE_SQL = f"""
WITH {_LAST_TWO_CTE},
rows AS ({_pc_rows})
SELECT upload_id, metric, cur, prev, {_c} AS change_pct, {_t} AS trend FROM rows"""

_ek_rows = " UNION ALL ".join([
    *(f"SELECT t.upload_id, '{m}' AS metric, {round_half_away(f't.{m}', 2)} AS value, "
      f"coalesce(l.{m}_cur, 0.0) AS cur, coalesce(l.{m}_prev, 0.0) AS prev FROM totals t LEFT JOIN last2 l USING (upload_id)"
      for m in ("revenue", "profit", "loss")),
    "SELECT t.upload_id, 'orders', CASE WHEN t.orders = 0 THEN CAST(t.n_rows AS DOUBLE) ELSE CAST(trunc(t.orders) AS DOUBLE) END, "
    "coalesce(CASE WHEN t.orders = 0 THEN CAST(l.n_rows_cur AS DOUBLE) ELSE l.orders_cur END, 0.0), "
    "coalesce(CASE WHEN t.orders = 0 THEN CAST(l.n_rows_prev AS DOUBLE) ELSE l.orders_prev END, 0.0) "
    "FROM totals t LEFT JOIN last2 l USING (upload_id)"])
EXECUTIVE_KPIS_SQL = f"""
WITH {_LAST_TWO_CTE},
totals AS (SELECT upload_id, sum(revenue) AS revenue, sum(profit) AS profit, sum(loss) AS loss, sum(orders) AS orders,
                  count(*) AS n_rows FROM metrics GROUP BY 1),
rows AS ({_ek_rows})
SELECT upload_id, metric, value, {_c} AS change_pct, {_t} AS trend FROM rows"""

PERIOD_TREND_SQL = f"""
WITH {_PERIODS_CTE},
totals AS (SELECT upload_id, sum(revenue) AS total FROM metrics GROUP BY 1)
SELECT upload_id, period, period_ord, CASE WHEN total <> 0 THEN 'revenue' ELSE 'rows' END AS measure,
       CASE WHEN total <> 0 THEN revenue ELSE CAST(n_rows AS DOUBLE) END AS value
FROM psums JOIN totals USING (upload_id)"""

_GROWTH_CTE = f"""
{_PERIODS_CTE},
positive AS (SELECT upload_id, period_ord, revenue,
                    lag(revenue) OVER (PARTITION BY upload_id ORDER BY period_ord) AS prev
             FROM psums WHERE revenue > 0),
ratios AS (SELECT upload_id, count(*) AS n_pos, avg(revenue / prev) AS mean_ratio FROM positive GROUP BY 1),
np AS (SELECT m.upload_id, CAST(count(p.period) AS INTEGER) AS n_periods
       FROM modes m LEFT JOIN psums p USING (upload_id) GROUP BY 1),
growth AS (
  SELECT upload_id, n_periods,
         CASE WHEN n_periods < 2 THEN 1 + 0.15 * 0.65 WHEN coalesce(n_pos, 0) >= 2 THEN mean_ratio ELSE 1.1 END AS raw_growth,
         CASE WHEN n_periods < 2 THEN 'few_periods' WHEN coalesce(n_pos, 0) >= 2 THEN NULL ELSE 'few_positive' END
           AS fallback
  FROM np LEFT JOIN ratios USING (upload_id))"""

GROWTH_RATE_SQL = f"""
WITH {_GROWTH_CTE}
SELECT upload_id, n_periods, raw_growth, least(greatest(raw_growth, 0.9), 1.5) AS growth, fallback FROM growth"""

GROWTH_FORECAST_SQL = f"""
WITH {_GROWTH_CTE},
h AS (SELECT CAST(range AS INTEGER) AS h FROM range(5))
SELECT g.upload_id, h.h,
       CASE WHEN h.h = 0 THEN 'Current' WHEN h.h = 1 THEN 'Next Order Date'
            ELSE 'Next +' || CAST(h.h AS VARCHAR) || ' Order Date' END AS period,
       CAST(greatest(1, floor(m.n * pow(least(greatest(g.raw_growth, 0.9), 1.5), h.h))) AS BIGINT) AS predicted
FROM growth g JOIN modes m USING (upload_id) CROSS JOIN h"""

_CHANGE_ALL = _change_sql("cur", "prev")
ALL_UPLOADS_KPIS_SQL = f"""
WITH {_METRICS_CTE},
withm AS (SELECT *, {date('order_date')} AS day FROM metrics),
monthly AS (SELECT year(day) * 12 + month(day) - 1 AS m, sum(revenue) AS revenue, sum(profit) AS profit,
                   sum(loss) AS loss, sum(orders) AS orders FROM withm WHERE day IS NOT NULL GROUP BY 1),
ranked AS (SELECT *, row_number() OVER (ORDER BY m DESC) AS rk FROM monthly),
totals AS (SELECT sum(revenue) AS revenue, sum(profit) AS profit, sum(loss) AS loss, sum(orders) AS orders FROM metrics),
rows AS ({" UNION ALL ".join(
    f"SELECT '{m}' AS metric, {round_half_away(f'(SELECT {m} FROM totals)', 2)} AS value, "
    f"coalesce((SELECT {m} FROM ranked WHERE rk = 1), 0.0) AS cur, "
    f"coalesce((SELECT {m} FROM ranked WHERE rk = 2), (SELECT {m} FROM ranked WHERE rk = 1), 0.0) AS prev"
    for m in ("revenue", "profit", "loss", "orders"))})
SELECT metric, value, cur, prev, {_CHANGE_ALL[0]} AS change_pct, {_CHANGE_ALL[1]} AS trend FROM rows"""

SCORE_SENTIMENT_SQL = f"""
WITH {sentiment_cte()}
SELECT feedback_id, upload_id, sentiment, net, confidence FROM scored"""

SENTIMENT_DISTRIBUTION_SQL = f"""
WITH {sentiment_cte()}
SELECT upload_id, sentiment, count(*) AS count FROM scored GROUP BY 1, 2"""


def _rates_sql(group: str, select_group: str) -> str:
    pos = "count(*) FILTER (WHERE sentiment = 'POSITIVE')"
    neg = "count(*) FILTER (WHERE sentiment = 'NEGATIVE')"
    return (f"SELECT {select_group}, count(*) AS n_rows, {round_half_away(f'100.0 * {pos} / count(*)', 2)} AS positive_pct, "
            f"{round_half_away(f'100.0 * {neg} / count(*)', 2)} AS negative_pct FROM scored GROUP BY {group}")


SENTIMENT_RATES_SQL = f"""
WITH {sentiment_cte()}
{_rates_sql('upload_id', 'upload_id')}"""

SENTIMENT_RATES_BY_CHANNEL_SQL = f"""
WITH {sentiment_cte()}
{_rates_sql('1', f"CASE WHEN {blank('channel')} THEN 'unknown' ELSE lower({trim('channel')}) END AS channel")}"""

PRODUCT_SENTIMENT_SUMMARY_SQL = f"""
WITH {sentiment_cte()},
named AS (SELECT * REPLACE ({trim('product')} AS product) FROM scored WHERE NOT {blank('product')})
SELECT product, count(*) AS n_rows,
       {round_half_away("100.0 * count(*) FILTER (WHERE sentiment = 'POSITIVE') / count(*)", 2)} AS positive_pct,
       {round_half_away("100.0 * count(*) FILTER (WHERE sentiment = 'NEGATIVE') / count(*)", 2)} AS negative_pct,
       avg(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS avg_rating
FROM named GROUP BY 1"""


def _top_words_sql(source: str, k: int) -> str:
    return f"""
words AS (SELECT upload_id, unnest({space_tokens('content')}) AS word FROM {source}),
counts AS (SELECT upload_id, word, count(*) AS count FROM words GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY upload_id ORDER BY count DESC, word) AS INTEGER) AS rank
           FROM counts)
SELECT upload_id, word, count, rank FROM ranked WHERE rank <= {k}"""


WORD_FREQUENCY_SQL = f"WITH {_top_words_sql('feedback', 15)}"

NEGATIVE_KEYWORDS_SQL = f"""
WITH {sentiment_cte()},
neg AS (SELECT * FROM scored WHERE sentiment = 'NEGATIVE'),
{_top_words_sql('neg', 10)}"""

AVERAGE_TEXT_LENGTH_SQL = f"""
SELECT upload_id, count(*) FILTER (WHERE content IS NOT NULL AND content <> '') AS n_texts,
       CAST(coalesce(floor(avg(length({norm('content')})) FILTER (WHERE content IS NOT NULL AND content <> '')), 0)
            AS BIGINT) AS avg_length
FROM feedback GROUP BY 1"""

_CURRENT_LABELS_CTE = f"""
normed AS (SELECT *, nullif(upper({trim('label')}), '') AS norm FROM feedback_labels),
cur AS (
  SELECT feedback_id, w.norm AS label, w.labeled_at AS labeled_at, w.annotator AS annotator, n_labels FROM (
    SELECT feedback_id,
           arg_min({{'norm': norm, 'labeled_at': labeled_at, 'annotator': annotator}},
                   (-epoch_us(labeled_at), norm IS NULL, norm, annotator)) AS w,
           count(DISTINCT (label, labeled_at, annotator)) AS n_labels
    FROM normed GROUP BY 1))"""

CLASSIFICATION_METRICS_SQL = f"""
WITH {sentiment_cte()}, {_CURRENT_LABELS_CTE},
j AS (SELECT s.upload_id, CASE WHEN c.label = 'POSITIVE' THEN 1 ELSE 0 END AS y,
             CASE WHEN s.sentiment = 'POSITIVE' THEN 1 ELSE 0 END AS p
      FROM scored s JOIN cur c USING (feedback_id) WHERE c.label IS NOT NULL),
agg AS (SELECT upload_id, count(*) AS n, avg(CASE WHEN p = y THEN 1.0 ELSE 0.0 END) AS acc,
               count(*) FILTER (WHERE p = 1 AND y = 1) AS tp, count(*) FILTER (WHERE p = 1 AND y = 0) AS fp,
               count(*) FILTER (WHERE p = 0 AND y = 1) AS fn FROM j GROUP BY 1),
pr AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS prec,
              CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS rec FROM agg)
SELECT upload_id, n, {round_half_away('acc', 3)} AS accuracy, {round_half_away('prec', 3)} AS precision,
       {round_half_away('rec', 3)} AS recall,
       {round_half_away('CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0.0 END', 3)} AS f1
FROM pr"""

UPSERT_FEEDBACK_LABELS_SQL = f"""
WITH {_CURRENT_LABELS_CTE}
SELECT feedback_id, label, labeled_at, annotator, n_labels FROM cur"""

TFIDF_FEATURES_SQL = """
WITH docs AS (SELECT feedback_id, upload_id, content FROM feedback),
n AS (SELECT upload_id, count(*) AS n FROM docs GROUP BY 1),
terms AS (SELECT feedback_id, upload_id, unnest(regexp_extract_all(lower(coalesce(content, '')), '[\\p{L}\\p{Nd}_]{2,}'))
          AS term FROM docs),
tf AS (SELECT feedback_id, upload_id, term, count(*) AS tf FROM terms GROUP BY 1, 2, 3),
totals AS (SELECT upload_id, term, sum(tf) AS total, count(*) AS df FROM tf GROUP BY 1, 2),
vocab AS (SELECT *, row_number() OVER (PARTITION BY upload_id ORDER BY total DESC, term) AS rk FROM totals),
raw AS (SELECT t.feedback_id, t.upload_id, t.term, t.tf,
               t.tf * (ln((1.0 + n.n) / (1.0 + v.df)) + 1.0) AS raw
        FROM tf t JOIN vocab v USING (upload_id, term) JOIN n USING (upload_id) WHERE v.rk <= 1000)
SELECT feedback_id, upload_id, term, tf, raw / sqrt(sum(raw * raw) OVER (PARTITION BY feedback_id)) AS weight FROM raw"""

SUMMARY_STATISTICS_SQL = f"""
WITH {_CELLS_CTE},
num AS (SELECT upload_id, column_name, {number('raw')} AS v FROM cell_types WHERE type = 'numeric'),
nums AS (
  SELECT upload_id, column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
         quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
  FROM num GROUP BY 1, 2),
oth AS (SELECT upload_id, column_name, raw, count(*) AS freq FROM cell_types
        WHERE type <> 'numeric' AND is_present GROUP BY 1, 2, 3),
others AS (SELECT upload_id, column_name, sum(freq) AS count, count(*) AS "unique",
                  arg_min(raw, (-freq, raw)) AS top, max(freq) AS freq FROM oth GROUP BY 1, 2)
SELECT t.upload_id, t.column_name,
       CAST(coalesce(CASE WHEN t.type = 'numeric' THEN n.count ELSE o.count END, 0) AS BIGINT) AS count,
       n.mean, n.std, n.min, n.p25, n.p50, n.p75, n.max, o."unique", o.top, o.freq
FROM typed t LEFT JOIN nums n USING (upload_id, column_name) LEFT JOIN others o USING (upload_id, column_name)"""

UPLOAD_QUALITY_REPORT_SQL = f"""
WITH {_CELLS_CTE},
per AS (SELECT upload_id, count(*) AS n_rows FROM lines GROUP BY 1),
cols AS (SELECT upload_id, CAST(count(*) AS INTEGER) AS n_columns,
                sum(CASE WHEN n_present = 0 THEN 0.0 ELSE 1.0 - greatest(greatest(n_numeric, n_date),
                    n_present - greatest(n_numeric, n_date)) / n_present END) / count(*) AS inconsistency
         FROM typed GROUP BY 1),
miss AS (SELECT upload_id, count(*) FILTER (WHERE NOT is_present) AS missing
         FROM parsed JOIN typed USING (upload_id, column_name) GROUP BY 1),
ok_lines AS (SELECT line_id FROM cell_types GROUP BY line_id HAVING bool_and(is_present AND fits)),
dv AS (SELECT upload_id, count(*) AS distinct_valid FROM (
         SELECT DISTINCT upload_id, {', '.join(_V)} FROM lines WHERE line_id IN (SELECT line_id FROM ok_lines))
       GROUP BY 1),
base AS (
  SELECT p.upload_id, p.n_rows, coalesce(c.n_columns, 0) AS n_columns,
         (p.n_rows - coalesce(dv.distinct_valid, 0)) / p.n_rows AS unclean_ratio,
         coalesce(m.missing, 0) / greatest(p.n_rows * coalesce(c.n_columns, 0), 1) AS missing_ratio,
         coalesce(c.inconsistency, 0.0) AS inconsistency
  FROM per p LEFT JOIN cols c USING (upload_id) LEFT JOIN miss m USING (upload_id) LEFT JOIN dv USING (upload_id)),
graded AS (
  SELECT upload_id, n_rows, n_columns,
         CASE WHEN unclean_ratio < 0.05 THEN 'pass' WHEN unclean_ratio < 0.20 THEN 'warning' ELSE 'fail' END AS cleanliness,
         CASE WHEN missing_ratio < 0.05 THEN 'pass' WHEN missing_ratio < 0.20 THEN 'warning' ELSE 'fail' END AS completeness,
         CASE WHEN inconsistency < 0.10 THEN 'pass' WHEN inconsistency < 0.25 THEN 'warning' ELSE 'fail' END AS consistency,
         CASE WHEN n_rows > 50 THEN 'pass' ELSE 'warning' END AS robustness,
         CASE WHEN n_columns > 3 THEN 'pass' ELSE 'warning' END AS diversity
  FROM base),
counted AS (
  SELECT *, (cleanliness = 'fail')::INT + (completeness = 'fail')::INT + (consistency = 'fail')::INT AS fails,
         (cleanliness = 'warning')::INT + (completeness = 'warning')::INT + (consistency = 'warning')::INT
           + (robustness = 'warning')::INT + (diversity = 'warning')::INT AS warns
  FROM graded)
SELECT upload_id, n_rows, n_columns, cleanliness, completeness, consistency, robustness, diversity,
       CAST(greatest(0, 100 - 40 * fails - 15 * warns) AS INTEGER) AS score,
       CASE WHEN fails > 0 THEN 'red' WHEN warns >= 2 THEN 'yellow' ELSE 'green' END AS status
FROM counted"""

CHART_RECOMMENDATIONS_SQL = f"""
WITH {_PERIODS_CTE},
np AS (SELECT upload_id, count(*) AS n FROM psums GROUP BY 1),
nk AS (SELECT upload_id,
              least(count(DISTINCT {label_or_null('category')}), 12) AS n_cat,
              least(count(DISTINCT {label_or_null('region')}), 10) AS n_reg,
              least(count(DISTINCT {label_or_null('product')}), 10) AS n_prod
       FROM lines GROUP BY 1),
j AS (SELECT m.upload_id, coalesce(np.n, 0) AS n_per, nk.n_cat, nk.n_reg, nk.n_prod
      FROM modes m LEFT JOIN np USING (upload_id) JOIN nk USING (upload_id))
SELECT upload_id, 'profitLoss' AS chart, n_per AS n_points, 'bar' AS type, 'period' AS x_key,
       ['profit', 'loss'] AS y_keys, 'currency' AS value_type FROM j
UNION ALL SELECT upload_id, 'revenueExpenses', n_per, CASE WHEN n_per > 6 THEN 'line' ELSE 'bar' END, 'period',
       ['revenue', 'expenses'], 'currency' FROM j
UNION ALL SELECT upload_id, 'salesByCategory', n_cat, CASE WHEN n_cat <= 6 THEN 'pie' ELSE 'bar_horizontal' END,
       'category', ['sales'], 'currency' FROM j
UNION ALL SELECT upload_id, 'regionalPerformance', n_reg, CASE WHEN n_reg <= 10 THEN 'bar' ELSE 'bar_horizontal' END,
       'region', ['sales', 'profit'], 'currency' FROM j
UNION ALL SELECT upload_id, 'topProducts', n_prod, 'bar_horizontal', 'product', ['sales', 'profit'], 'currency' FROM j"""

_NUMERIC_POS = ", ".join(f"('{c}', {i})" for i, c in enumerate(NUMERIC_CANDIDATES))

TOP_CORRELATIONS_SQL = f"""
WITH {_CELLS_CTE},
pos(column_name, pos) AS (VALUES {_NUMERIC_POS}),
okcols AS (SELECT upload_id, column_name, pos FROM typed JOIN pos USING (column_name) WHERE type = 'numeric'),
vals AS (SELECT line_id, upload_id, column_name, {number('raw')} AS v FROM cells),
lpairs AS (
  SELECT a.upload_id, a.column_name AS a, b.column_name AS b FROM okcols a JOIN okcols b USING (upload_id)
  WHERE a.pos < b.pos),
lstats AS (
  SELECT p.upload_id, p.a, p.b, regr_count(vb.v, va.v) AS n, regr_sxx(vb.v, va.v) AS sxx,
         regr_syy(vb.v, va.v) AS syy, regr_sxy(vb.v, va.v) AS sxy
  FROM lpairs p JOIN vals va ON va.upload_id = p.upload_id AND va.column_name = p.a
  JOIN vals vb ON vb.line_id = va.line_id AND vb.column_name = p.b GROUP BY 1, 2, 3),
fstats AS (
  SELECT upload_id, 'rating' AS a, 'price' AS b, regr_count(p, r) AS n, regr_sxx(p, r) AS sxx, regr_syy(p, r) AS syy,
         regr_sxy(p, r) AS sxy
  FROM (SELECT upload_id, CAST(rating AS DOUBLE) AS r, CASE WHEN isnan(price) THEN NULL ELSE price END AS p FROM feedback)
  GROUP BY 1),
allp AS (
  SELECT upload_id, a, b, CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) ELSE 0.0 END AS r
  FROM (SELECT * FROM lstats UNION ALL SELECT * FROM fstats)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY upload_id ORDER BY abs(r) DESC, a DESC, b DESC) AS rk FROM allp)
SELECT upload_id, a || ' vs ' || b AS factor,
       CASE WHEN r > 0 THEN 'positive' WHEN r < 0 THEN 'negative' ELSE 'neutral' END AS relationship,
       {round_half_away('abs(r)', 3)} AS strength, r
FROM ranked WHERE rk <= 5"""

REVENUE_TREND_LINE_SQL = f"""
WITH {_PERIODS_CTE},
fit AS (
  SELECT upload_id, count(*) AS points, regr_slope(revenue, period_ord) AS slope, regr_r2(revenue, period_ord) AS r2,
         avg(revenue) AS y, avg(period_ord) AS x, max(period_ord) AS last, max(revenue) > min(revenue) AS varies
  FROM psums GROUP BY 1)
SELECT m.upload_id, coalesce(points, 0) AS n_periods, CASE WHEN points >= 2 THEN slope END AS slope,
       CASE WHEN points >= 2 AND varies THEN r2 END AS r2,
       CASE WHEN points >= 2 THEN [y + slope * (last + h - x) FOR h IN [1, 2, 3, 4]] END AS forecast
FROM modes m LEFT JOIN fit USING (upload_id)"""

PRODUCT_SCORECARD_SQL = f"""
WITH {_METRICS_CTE},
sold AS (SELECT {trim('product')} AS product, sum(sales) AS sales, sum(profit) AS profit, count(*) AS n_sales
         FROM metrics WHERE NOT {blank('product')} GROUP BY 1),
reviewed AS ({PRODUCT_SENTIMENT_SUMMARY_SQL})
SELECT coalesce(s.product, r.product) AS product, coalesce(sales, 0) AS sales, coalesce(profit, 0) AS profit,
       coalesce(n_sales, 0) AS n_sales, coalesce(r.n_rows, 0) AS n_texts, positive_pct, negative_pct, avg_rating
FROM sold s FULL JOIN reviewed r ON s.product = r.product"""

_BY_DIMENSION = " UNION ALL ".join(
    f"SELECT upload_id, period_ord, revenue, '{d}' AS dimension, coalesce({label_or_null(d)}, 'Unknown') AS value, "
    f"max({d} IS NOT NULL) OVER (PARTITION BY upload_id) AS has FROM periods" for d in ("region", "category", "product"))
EXPLAIN_REVENUE_CHANGE_SQL = f"""
WITH {_LAST_TWO_CTE},
ends AS (SELECT upload_id, max(period_ord) FILTER (WHERE rk = 1) AS last, max(period_ord) FILTER (WHERE rk = 2) AS before,
                max(revenue) FILTER (WHERE rk = 1) - max(revenue) FILTER (WHERE rk = 2) AS whole FROM ranked GROUP BY 1),
cells AS ({_BY_DIMENSION}),
parts AS (
  SELECT upload_id, dimension, value, whole, coalesce(sum(revenue) FILTER (WHERE period_ord = last), 0.0) AS cur,
         coalesce(sum(revenue) FILTER (WHERE period_ord = before), 0.0) AS prev
  FROM cells JOIN ends USING (upload_id) WHERE has AND period_ord IN (last, before) GROUP BY 1, 2, 3, 4)
SELECT upload_id, dimension, value, cur, prev, cur - prev AS change, CASE WHEN whole <> 0 THEN (cur - prev) / whole END AS share FROM parts"""
