"""All reference SQL by job name, gathered from the modules beside each job's code."""

from __future__ import annotations

from tabsight.operators import reference_sql as operators_sql
from tabsight.streaming import reference_sql as streaming_sql
from tabsight.sources import reference_sql as sources_sql

REFERENCE_SQL: dict[str, str] = {
    "all_uploads_kpis": operators_sql.ALL_UPLOADS_KPIS_SQL,
    "all_uploads_top_products": operators_sql.ALL_UPLOADS_TOP_PRODUCTS_SQL,
    "average_text_length": operators_sql.AVERAGE_TEXT_LENGTH_SQL,
    "basic_clean": operators_sql.BASIC_CLEAN_SQL,
    "breakdown_share": operators_sql.BREAKDOWN_SHARE_SQL,
    "calendar_periods": operators_sql.CALENDAR_PERIODS_SQL,
    "chart_recommendations": operators_sql.CHART_RECOMMENDATIONS_SQL,
    "classification_metrics": operators_sql.CLASSIFICATION_METRICS_SQL,
    "coerce_dates": operators_sql.COERCE_DATES_SQL,
    "coerce_numeric": operators_sql.COERCE_NUMERIC_SQL,
    "composition": operators_sql.COMPOSITION_SQL,
    "dataset_overview": operators_sql.DATASET_OVERVIEW_SQL,
    "dimension_breakdown": operators_sql.DIMENSION_BREAKDOWN_SQL,
    "dimension_values": operators_sql.DIMENSION_VALUES_SQL,
    "distribution": operators_sql.DISTRIBUTION_SQL,
    "drop_duplicate_rows": operators_sql.DROP_DUPLICATE_ROWS_SQL,
    "drop_empty_rows": operators_sql.DROP_EMPTY_ROWS_SQL,
    "drop_invalid_rows": operators_sql.DROP_INVALID_ROWS_SQL,
    "executive_kpis": operators_sql.EXECUTIVE_KPIS_SQL,
    "filter_drill": operators_sql.FILTER_DRILL_SQL,
    "financial_metrics": operators_sql.FINANCIAL_METRICS_SQL,
    "growth_forecast": operators_sql.GROWTH_FORECAST_SQL,
    "growth_rate": operators_sql.GROWTH_RATE_SQL,
    "impute_median": operators_sql.IMPUTE_MEDIAN_SQL,
    "impute_mode": operators_sql.IMPUTE_MODE_SQL,
    "infer_column_types": operators_sql.INFER_COLUMN_TYPES_SQL,
    "monthly_series": operators_sql.MONTHLY_SERIES_SQL,
    "negative_keywords": operators_sql.NEGATIVE_KEYWORDS_SQL,
    "normalize_whitespace": operators_sql.NORMALIZE_WHITESPACE_SQL,
    "period_change": operators_sql.PERIOD_CHANGE_SQL,
    "explain_revenue_change": operators_sql.EXPLAIN_REVENUE_CHANGE_SQL,
    "period_trend": operators_sql.PERIOD_TREND_SQL,
    "preview_rows": operators_sql.PREVIEW_ROWS_SQL,
    "product_sentiment_summary": operators_sql.PRODUCT_SENTIMENT_SUMMARY_SQL,
    "product_scorecard": operators_sql.PRODUCT_SCORECARD_SQL,
    "profit_loss_by_period": operators_sql.PROFIT_LOSS_BY_PERIOD_SQL,
    "regional_performance": operators_sql.REGIONAL_PERFORMANCE_SQL,
    "revenue_trend_line": operators_sql.REVENUE_TREND_LINE_SQL,
    "revenue_expenses_by_period": operators_sql.REVENUE_EXPENSES_BY_PERIOD_SQL,
    "row_periods": operators_sql.ROW_PERIODS_SQL,
    "sales_by_category": operators_sql.SALES_BY_CATEGORY_SQL,
    "score_sentiment": operators_sql.SCORE_SENTIMENT_SQL,
    "sentiment_distribution": operators_sql.SENTIMENT_DISTRIBUTION_SQL,
    "sentiment_rates_by_channel": operators_sql.SENTIMENT_RATES_BY_CHANNEL_SQL,
    "sentiment_rates": operators_sql.SENTIMENT_RATES_SQL,
    "sorted_rows": operators_sql.SORTED_ROWS_SQL,
    "summary_statistics": operators_sql.SUMMARY_STATISTICS_SQL,
    "tfidf_features": operators_sql.TFIDF_FEATURES_SQL,
    "top_correlations": operators_sql.TOP_CORRELATIONS_SQL,
    "top_products": operators_sql.TOP_PRODUCTS_SQL,
    "trim_categoricals": operators_sql.TRIM_CATEGORICALS_SQL,
    "type_consistency": operators_sql.TYPE_CONSISTENCY_SQL,
    "unclean_rows": operators_sql.UNCLEAN_ROWS_SQL,
    "upload_quality_report": operators_sql.UPLOAD_QUALITY_REPORT_SQL,
    "upsert_feedback_labels": operators_sql.UPSERT_FEEDBACK_LABELS_SQL,
    "word_frequency": operators_sql.WORD_FREQUENCY_SQL,
    "export_cleaned_csv": streaming_sql.EXPORT_CLEANED_CSV_SQL,
    "ingest_ledger_rows": streaming_sql.INGEST_LEDGER_ROWS_SQL,
    "stream_feedback_sentiment": streaming_sql.STREAM_FEEDBACK_SENTIMENT_SQL,
    "stream_monthly_revenue": streaming_sql.STREAM_MONTHLY_REVENUE_SQL,
    "csv_scan_raw": sources_sql.CSV_SCAN_RAW_SQL,
    "csv_scan": sources_sql.CSV_SCAN_SQL,
    "detect_column_roles": sources_sql.DETECT_COLUMN_ROLES_SQL,
    "header_role_bindings": sources_sql.HEADER_ROLE_BINDINGS_SQL,
    "json_records_scan": sources_sql.JSON_RECORDS_SCAN_SQL,
    "score_text_requests": sources_sql.SCORE_TEXT_REQUESTS_SQL,
    "validate_analyze_requests": sources_sql.VALIDATE_ANALYZE_REQUESTS_SQL,
}
