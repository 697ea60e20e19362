"""Plan checks: core jobs stay JVM-side, prune columns at the scan and limit top-k lists before shuffling."""

import os

import pytest

from tabsight import jobs
from tabsight.operators import clean
from tabsight.plans.cleaned_reports import report_cleaned_ledgers
from tabsight.sources.tables import ledger_lines

CORE_JOBS = ["financial_metrics", "executive_kpis", "sales_by_category", "top_products", "dimension_breakdown",
             "sorted_rows", "infer_column_types", "drop_invalid_rows", "score_sentiment", "word_frequency",
             "sentiment_rates", "calendar_periods", "row_periods", "monthly_series", "csv_scan", "json_records_scan"]
TOP_K_JOBS = ["sales_by_category", "regional_performance", "top_products", "composition", "distribution",
              "dimension_breakdown", "sorted_rows", "preview_rows", "word_frequency", "negative_keywords"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE_JOBS)
def test_no_python_in_core_jobs(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("name", TOP_K_JOBS)
def test_top_k_limits_before_shuffle(spark, small_dir, name):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(getattr(jobs, name)(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    df = jobs.sales_by_category(spark, small_dir)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("order_date" not in s and "received_at" not in s for s in schemas)


@pytest.mark.parametrize("name", ["csv_scan", "csv_scan_raw"])
def test_hot_uploads_are_not_joined_in_one_task(spark, small_dir, name):
    """Rows are joined by upload and slice, never by upload alone."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        plan = _plan(getattr(jobs, name)(spark, small_dir))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    joins = [line for line in plan.splitlines() if "Join [upload_id" in line and "Inner" in line]
    assert joins and all("_slice" in line for line in joins)


def test_correlations_read_no_dates(spark, small_dir):
    """Only numbers matter to them, so cells aren't read as dates as well."""
    assert "gettimestamp" not in _plan(jobs.top_correlations(spark, small_dir))


def test_fills_count_the_cells_once(spark, small_dir):
    """Medians and modes read the stored counts, not the ledger rows again."""
    assert "FileScan" not in _plan(clean.column_fills(clean.valid_rows(ledger_lines(spark, small_dir))))


def test_reports_profile_the_ledger_once(spark, small_dir):
    """Reports take column types and uploads from one stored profile, not from the ledger rows again."""
    lines = ledger_lines(spark, small_dir)
    assert "FileScan" not in _plan(report_cleaned_ledgers(lines, clean.clean_uploads(lines)))


def test_narratives_score_texts_once(spark, small_dir):
    """Rates, keywords and classifiers read the stored sentiment instead of searching the texts for terms again."""
    assert "regexp_extract_all" not in _plan(jobs.segment_narratives(spark, small_dir))
