"""Reference SQL (DuckDB) for the incremental jobs: each equals one batch run over the whole input."""

from __future__ import annotations

from tabsight.functions.cells_sql import LINES_CTE, VALUE_COLUMNS, blank, date, number_or_zero, sentiment_cte, trim

INGEST_LEDGER_ROWS_SQL = "SELECT DISTINCT * FROM ledger_rows"

STREAM_MONTHLY_REVENUE_SQL = f"""
WITH {LINES_CTE}
SELECT strftime({date('order_date')}, '%Y-%m') AS month,
       CASE WHEN {blank('region')} THEN 'Unknown' ELSE {trim('region')} END AS region,
       sum({number_or_zero('revenue')}) AS revenue, count(*) AS n_rows
FROM lines WHERE {date('order_date')} IS NOT NULL GROUP BY 1, 2"""

STREAM_FEEDBACK_SENTIMENT_SQL = f"""
WITH {sentiment_cte()}
SELECT feedback_id, upload_id, sentiment, net, confidence FROM scored"""

EXPORT_CLEANED_CSV_SQL = f"""
SELECT DISTINCT line_id, upload_id, {', '.join(f"nullif({c}, '') AS {c}" for c in VALUE_COLUMNS)} FROM ledger_rows"""
