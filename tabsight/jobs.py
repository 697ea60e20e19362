"""Ready-to-run jobs: each reads the input tables from a folder and returns a DataFrame.

Every job takes ``(spark, base)`` where ``base`` holds one
``<table>.parquet`` per input table, and returns a lazy DataFrame over the
whole tables. Nothing is collected here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabsight.operators import (clean, explore, feedback_figures, findings, insights, kpis, ml, outliers, periods, products, profile,
                                stats, text)
from tabsight.plans import cleaned_reports, reports, sales_records
from tabsight.session import scratch_path
from tabsight.sources import csv_records, csv_sink, requests
from tabsight.streaming import incremental
from tabsight.sources.tables import LEDGER_LABEL_COLUMNS, ledger_lines, lexicon, read_table


MONEY = ("revenue", "cost", "profit", "loss", "units")


def _lines(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    return ledger_lines(spark, base, *columns)


# Cleaning
def normalize_whitespace(spark, base):
    return clean.normalize_whitespace(read_table(spark, base, "feedback"))


def drop_empty_rows(spark, base):
    return clean.drop_empty_rows(_lines(spark, base))


def drop_duplicate_rows(spark, base):
    return clean.drop_duplicate_rows(_lines(spark, base))


def coerce_numeric(spark, base):
    return clean.coerce_numeric(_lines(spark, base, *MONEY))


def coerce_dates(spark, base):
    return clean.coerce_dates(_lines(spark, base, "order_date"))


def trim_categoricals(spark, base):
    return clean.trim_categoricals(_lines(spark, base, *LEDGER_LABEL_COLUMNS))


def drop_invalid_rows(spark, base):
    return clean.drop_invalid_rows(_lines(spark, base))


def impute_median(spark, base):
    return clean.impute_median(_lines(spark, base))


def approx_median_impute(spark, base):
    return clean.approx_median_impute(_lines(spark, base))


def impute_mode(spark, base):
    return clean.impute_mode(_lines(spark, base))


def basic_clean(spark, base):
    return clean.basic_clean(_lines(spark, base))


def clean_uploads(spark, base):
    return _written(clean.clean_uploads(_lines(spark, base)), spark, "clean_uploads")


def cleaning_audit(spark, base):
    return clean.cleaning_audit(_lines(spark, base))


# Profiling
def infer_column_types(spark, base):
    return profile.infer_column_types(_lines(spark, base))


def dataset_overview(spark, base):
    return profile.dataset_overview(_lines(spark, base))


def unclean_rows(spark, base):
    return profile.unclean_rows(_lines(spark, base))


def type_consistency(spark, base):
    return profile.type_consistency(_lines(spark, base))


def summary_statistics(spark, base):
    return profile.summary_statistics(_lines(spark, base))


def upload_quality_report(spark, base):
    return _written(profile.upload_quality_report(_lines(spark, base)), spark, "upload_quality_report")


def explorer_profile(spark, base):
    return profile.explorer_profile(_lines(spark, base))


# Periods and KPIs
def calendar_periods(spark, base):
    return periods.calendar_periods(_lines(spark, base, "order_date"))


def row_periods(spark, base):
    return periods.row_periods(_lines(spark, base, "order_date"))


def financial_metrics(spark, base):
    return kpis.financial_metrics(_lines(spark, base, *MONEY))


def profit_loss_by_period(spark, base):
    return kpis.profit_loss_by_period(_lines(spark, base, "order_date", *MONEY))


def revenue_expenses_by_period(spark, base):
    return kpis.revenue_expenses_by_period(_lines(spark, base, "order_date", *MONEY))


def period_change(spark, base):
    return kpis.period_change(_lines(spark, base, "order_date", *MONEY))


def executive_kpis(spark, base):
    return kpis.executive_kpis(_lines(spark, base, "order_date", *MONEY))


def sales_by_category(spark, base):
    return kpis.sales_by_category(_lines(spark, base, "category", *MONEY))


def regional_performance(spark, base):
    return kpis.regional_performance(_lines(spark, base, "region", *MONEY))


def top_products(spark, base):
    return kpis.top_products(_lines(spark, base, "product", *MONEY))


def all_uploads_top_products(spark, base):
    return kpis.all_uploads_top_products(_lines(spark, base, "product", *MONEY))


def all_uploads_kpis(spark, base):
    return kpis.all_uploads_kpis(_lines(spark, base, "order_date", *MONEY))


def composition(spark, base):
    return kpis.composition(_lines(spark, base, "category"))


def distribution(spark, base):
    return kpis.distribution(_lines(spark, base, "region"))


def period_trend(spark, base):
    return kpis.period_trend(_lines(spark, base, "order_date", *MONEY))


def growth_rate(spark, base):
    return kpis.growth_rate(_lines(spark, base, "order_date", *MONEY))


def growth_forecast(spark, base):
    return kpis.growth_forecast(_lines(spark, base, "order_date", *MONEY))


def chart_recommendations(spark, base):
    return kpis.chart_recommendations(_lines(spark, base))


# Explorer
def dimension_values(spark, base):
    return explore.dimension_values(_lines(spark, base, "region"))


def filter_drill(spark, base):
    return explore.filter_drill(_lines(spark, base, "region", "category"))


def dimension_breakdown(spark, base):
    return explore.dimension_breakdown(_lines(spark, base, "region", "revenue", "profit"))


def monthly_series(spark, base):
    return explore.monthly_series(_lines(spark, base, "order_date", "revenue", "profit"))


def breakdown_share(spark, base):
    return explore.breakdown_share(_lines(spark, base, "region", "revenue", "profit"))


def sorted_rows(spark, base):
    return explore.sorted_rows(_lines(spark, base, "revenue"))


def preview_rows(spark, base):
    return explore.preview_rows(_lines(spark, base))


# Feedback text
def _feedback(spark, base):
    return read_table(spark, base, "feedback")


def _lexicon(spark, base):
    return lexicon(spark, base)


def score_sentiment(spark, base):
    return text.score_sentiment(_feedback(spark, base), _lexicon(spark, base))


def sentiment_distribution(spark, base):
    return text.sentiment_distribution(_feedback(spark, base), _lexicon(spark, base))


def sentiment_rates(spark, base):
    return text.sentiment_rates(_feedback(spark, base), _lexicon(spark, base))


def sentiment_rates_by_channel(spark, base):
    return text.sentiment_rates_by_channel(_feedback(spark, base), _lexicon(spark, base))


def product_sentiment_summary(spark, base):
    return text.product_sentiment_summary(_feedback(spark, base), _lexicon(spark, base))


def negative_keywords(spark, base):
    return text.negative_keywords(_feedback(spark, base), _lexicon(spark, base))


def word_frequency(spark, base):
    return text.word_frequency(_feedback(spark, base))


def average_text_length(spark, base):
    return text.average_text_length(_feedback(spark, base))


# Models
def tfidf_features(spark, base):
    return ml.tfidf_features(_feedback(spark, base))


def stratified_split(spark, base):
    return ml.stratified_split(_feedback(spark, base), _lexicon(spark, base))


def train_text_classifier(spark, base):
    return ml.train_text_classifier(_feedback(spark, base), _lexicon(spark, base))


def train_label_classifier(spark, base):
    return ml.train_label_classifier(_feedback(spark, base), read_table(spark, base, "feedback_labels"))


def predict_feedback_sentiment(spark, base):
    return ml.predict_feedback_sentiment(_feedback(spark, base), read_table(spark, base, "feedback_labels"))


def classification_metrics(spark, base):
    return ml.classification_metrics(_feedback(spark, base), read_table(spark, base, "feedback_labels"),
                                     _lexicon(spark, base))


# Raw CSV records, headers and API requests
def csv_scan(spark, base):
    return csv_records.csv_scan(read_table(spark, base, "csv_lines"))


def csv_scan_raw(spark, base):
    return csv_records.csv_scan_raw(read_table(spark, base, "csv_lines"))


def detect_column_roles(spark, base):
    return csv_records.detect_column_roles(read_table(spark, base, "csv_lines"))


def header_role_bindings(spark, base):
    return csv_records.header_role_bindings(read_table(spark, base, "uploads"))


def validate_analyze_requests(spark, base):
    return requests.validate_analyze_requests(read_table(spark, base, "api_requests"))


def json_records_scan(spark, base):
    return requests.json_records_scan(read_table(spark, base, "api_requests"))


def score_text_requests(spark, base):
    return requests.score_text_requests(read_table(spark, base, "api_requests"), _lexicon(spark, base))


# Statistics and sketches
def top_correlations(spark, base):
    return stats.top_correlations(_lines(spark, base), _feedback(spark, base))


def approx_distinct_products(spark, base):
    return stats.approx_distinct_products(_lines(spark, base, "product"))


def approx_summary_quartiles(spark, base):
    return stats.approx_summary_quartiles(_lines(spark, base))


def approx_word_frequency(spark, base):
    return stats.approx_word_frequency(_feedback(spark, base))


# Incremental loads and streams
def ingest_ledger_rows(spark, base):
    return incremental.ingest_ledger_rows(spark, base)


def stream_monthly_revenue(spark, base):
    return incremental.stream_monthly_revenue(spark, base)


def stream_feedback_sentiment(spark, base):
    return incremental.stream_feedback_sentiment(spark, base, _lexicon(spark, base))


def upsert_feedback_labels(spark, base):
    return incremental.upsert_feedback_labels(spark, base)


# Findings, reports and export
def segment_recommendations(spark, base):
    fb = _feedback(spark, base)
    pairs = stats._rank_pairs(stats.feedback_correlations(fb)).groupBy("upload_id").count() \
        .withColumnRenamed("count", "n_pairs")
    return findings.segment_recommendations(fb, _lexicon(spark, base), pairs).select(
        "upload_id", "item", "action", "priority")


def segment_narratives(spark, base):
    fb = _feedback(spark, base)
    lex = _lexicon(spark, base)
    scored = text.with_sentiment(fb.select("feedback_id", "upload_id", "content"), lex).checkpoint()  # four steps read it
    pairs = stats._rank_pairs(stats.feedback_correlations(fb)).groupBy("upload_id").count() \
        .withColumnRenamed("count", "n_pairs")
    return findings.narratives(text.rates(scored, ["upload_id"]), findings.top_negative_words(scored, ["upload_id"]),
                               pairs, ml.imitate_sentiment(scored), ["upload_id"])


def descriptive_kpis(spark, base):
    return findings.descriptive_kpis(_lines(spark, base), _feedback(spark, base), _lexicon(spark, base))


def analyze_uploaded_rows(spark, base):
    return reports.analyze_uploaded_rows(_lines(spark, base), _feedback(spark, base),
                                         read_table(spark, base, "uploads"), _lexicon(spark, base))


def analyze_dataset_files(spark, base):
    return reports.analyze_dataset_files(read_table(spark, base, "csv_lines"), read_table(spark, base, "uploads"),
                                         _lexicon(spark, base))


def export_cleaned_csv(spark, base):
    """Write one CSV folder per upload, read it back and check every cell survived."""
    lines = _lines(spark, base)
    path = scratch_path(spark, "upload_csv")
    csv_sink.write_upload_csv(lines, path)
    back = csv_sink.read_upload_csv(spark, path)
    bad = csv_sink.round_trip_mismatches(lines, back).count()
    if bad:
        raise RuntimeError(f"{bad} rows changed in the CSV round trip under {path}")
    return back


def _written(df, spark, purpose):
    """Store a result as a Parquet table in the shared checkpoint folder and return the stored rows."""
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


def analyze_json_requests(spark, base):
    return reports.analyze_json_requests(read_table(spark, base, "api_requests"), read_table(spark, base, "uploads"),
                                         _lexicon(spark, base))


# Products, outliers and figures beyond single reports
def revenue_trend_line(spark, base):
    return kpis.revenue_trend_line(_lines(spark, base, "order_date", *MONEY))


def product_scorecard(spark, base):
    return products.product_scorecard(_lines(spark, base, "product", *MONEY), _feedback(spark, base), _lexicon(spark, base))


def segment_products(spark, base):
    return products.segment_products(_lines(spark, base, "product", *MONEY))


def explorer_view(spark, base):
    return explore.explorer_view(_lines(spark, base))


def feedback_report_figures(spark, base):
    return feedback_figures.feedback_report_figures(_feedback(spark, base), _lexicon(spark, base))


def treat_outliers(spark, base):
    """Write the ledger with capped measures and list the capped cells."""
    return outliers.list_outliers(_written(outliers.cap_outliers(_lines(spark, base)), spark, "treated_ledger"))


def clean_and_report_ledgers(spark, base):
    """Write the cleaned rows, then one report row per upload."""
    lines = _lines(spark, base)
    prof = profile.column_profile(lines).checkpoint()  # a row per upload
    cleaned = _written(clean.clean_uploads(lines, prof), spark, "cleaned_ledger")
    return _written(cleaned_reports.report_cleaned_ledgers(lines, cleaned, prof), spark, "cleaned_reports")


def unify_sales_records(spark, base):
    """Write one sales table from the ledger uploads of all formats."""
    unified = sales_records.unify_sales_records(read_table(spark, base, "uploads"), _lines(spark, base),
                                                read_table(spark, base, "csv_lines"), read_table(spark, base, "api_requests"))
    return _written(unified, spark, "sales_records")


def explain_revenue_change(spark, base):
    return insights.explain_revenue_change(_lines(spark, base))


def ledger_insights(spark, base):
    return insights.ledger_insights(_lines(spark, base))
