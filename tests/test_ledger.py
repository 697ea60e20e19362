"""Ledger operators on small in-memory uploads, checked against hand-computed values."""

import math

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tabsight.operators import clean, explore, kpis, periods, profile
from tabsight.plans.ranking import exact_quantiles
from tabsight.sources.tables import LEDGER_VALUE_COLUMNS

COLS = ["line_id", "upload_id", "line_no"] + LEDGER_VALUE_COLUMNS
SCHEMA = "line_id BIGINT, upload_id BIGINT, line_no BIGINT, " + ", ".join(f"{c} STRING" for c in LEDGER_VALUE_COLUMNS)


def ledger(spark, rows):
    full = []
    for r in rows:
        d = {c: None for c in COLS}
        d.update(r)
        full.append(tuple(d[c] for c in COLS))
    return spark.createDataFrame(full, SCHEMA)


def sales_upload(spark, upload_id=1):
    # Five sales rows without dates (positional periods), as in a small demo sheet.
    data = [(100, 20, 5, 10, "A", "North", "P1"), (150, 30, 10, 15, "B", "South", "P2"),
            (200, 40, 8, 20, "A", "North", "P3"), (180, 35, 12, 18, "C", "West", "P1"),
            (220, 45, 6, 22, "B", "South", "P2")]
    return ledger(spark, [dict(line_id=upload_id * 100 + i, upload_id=upload_id, line_no=i + 1, revenue=str(r),
                               profit=str(p), loss=str(lo), units=str(o), category=c, region=g, product=pr)
                          for i, (r, p, lo, o, c, g, pr) in enumerate(data)])


def test_row_buckets_are_not_tiles(spark):
    df = ledger(spark, [dict(line_id=i, upload_id=1, line_no=i + 1, revenue="1") for i in range(10)])
    got = [r.bucket for r in periods.row_periods(df).orderBy("line_id").collect()]
    assert got == [1, 1, 1, 2, 2, 3, 3, 3, 4, 4]


def test_row_buckets_cross_chunks(spark):
    rows = [dict(line_id=i, upload_id=7, line_no=i * 3 + 1, revenue="1") for i in range(250)]
    df = ledger(spark, rows)
    pos = periods.with_row_buckets(df.select("line_id", "upload_id", "line_no")).orderBy("line_no").collect()
    k = min(12, max(4, math.ceil(250 / 10)))
    assert [r.bucket for r in pos] == [i * k // 250 + 1 for i in range(250)]


def test_positions_use_small_chunks(spark):
    from tabsight.plans.ranking import row_positions
    rows = [dict(line_id=1000 - i, upload_id=u, line_no=i // 2, revenue="1") for u in (1, 2) for i in range(40)]
    df = ledger(spark, rows)
    got = row_positions(df, ["upload_id"], "line_no", "line_id", chunk_width=4).collect()
    for u in (1, 2):
        ordered = sorted((r for r in got if r.upload_id == u), key=lambda r: (r.line_no, r.line_id))
        assert [r.row_index for r in ordered] == list(range(40))


def test_executive_kpis_without_dates(spark):
    out = {r.metric: r for r in kpis.executive_kpis(sales_upload(spark)).collect()}
    assert out["revenue"].value == 850.0 and out["revenue"].change_pct == 22.2 and out["revenue"].trend == "up"
    assert out["profit"].value == 170.0 and out["profit"].change_pct == 28.6
    assert out["loss"].value == 41.0 and out["loss"].change_pct == -50.0 and out["loss"].trend == "down"
    assert out["orders"].value == 85.0 and out["orders"].change_pct == 22.2


def test_rankings(spark):
    df = sales_upload(spark)
    cats = [(r.category, r.sales, r.rank) for r in kpis.sales_by_category(df).orderBy("rank").collect()]
    assert cats == [("B", 370.0, 1), ("A", 300.0, 2), ("C", 180.0, 3)]
    regions = [(r.region, r.sales, r.profit) for r in kpis.regional_performance(df).orderBy("rank").collect()]
    assert regions == [("South", 370.0, 75.0), ("North", 300.0, 60.0), ("West", 180.0, 35.0)]
    prods = [(r.product, r.sales, r.profit) for r in kpis.top_products(df).orderBy("rank").collect()]
    assert prods == [("P2", 370.0, 75.0), ("P1", 280.0, 55.0), ("P3", 200.0, 40.0)]


def test_profit_loss_by_period(spark):
    got = [(r.period, r.profit, r.loss) for r in kpis.profit_loss_by_period(sales_upload(spark)).collect()]
    assert got == [("P1", 50.0, 15.0), ("P2", 40.0, 8.0), ("P3", 35.0, 12.0), ("P4", 45.0, 6.0)]


def test_growth_rate_and_forecast(spark):
    g = kpis.growth_rate(sales_upload(spark)).collect()[0]
    assert g.raw_growth == pytest.approx((200 / 250 + 180 / 200 + 220 / 180) / 3)
    assert g.growth == pytest.approx(0.974074, abs=1e-6) and g.fallback is None
    f = [r.predicted for r in kpis.growth_forecast(sales_upload(spark)).orderBy("h").collect()]
    assert f == [5, 4, 4, 4, 4]


def test_derived_profit_and_loss(spark):
    df = ledger(spark, [dict(line_id=1, upload_id=1, line_no=1, revenue="$100", cost="130"),
                        dict(line_id=2, upload_id=1, line_no=2, revenue="junk", cost="5")])
    got = {r.line_id: r for r in kpis.financial_metrics(df).collect()}
    assert got[1].profit == -30.0 and got[1].loss == 30.0
    assert got[2].revenue == 0.0 and got[2].profit == -5.0 and got[2].loss == 5.0


def test_calendar_periods_months_years_and_unparsed(spark):
    months = [f"2024-{m:02d}-01" for m in range(1, 8)] + ["soon"]
    df = ledger(spark, [dict(line_id=i, upload_id=1, line_no=i, order_date=d) for i, d in enumerate(months)]
                + [dict(line_id=100 + i, upload_id=2, line_no=i, order_date=d)
                   for i, d in enumerate(["2023-05-01", "2024-01-02", "bad"])])
    got = {r.line_id: (r.period, r.period_ord) for r in periods.calendar_periods(df).collect()}
    assert got[0] == ("2024-01", 2024 * 12) and got[7] == (None, None)
    assert got[100] == ("2023", 2023) and got[102] == (None, None)


def dirty_upload(spark):
    # Made-up dirty rows: padding, blanks, junk money, a bad date and an exact repeat.
    rows = [("2024-01-05", "North", "$1,200"), ("2024-01-05", " North ", "1200"), ("2024-02-10", "South", ""),
            ("", "South", "300"), ("2024-03-01", "", "50%"), ("2024-03-02", "West", "n/a"), ("soon", "West", "400"),
            ("2024-01-05", "North", "$1,200")]
    return ledger(spark, [dict(line_id=i + 1, upload_id=9, line_no=i + 1, order_date=d, region=g, revenue=s)
                          for i, (d, g, s) in enumerate(rows)])


def test_types_and_invalid_rows(spark):
    df = dirty_upload(spark)
    types = {r.column_name: r.type for r in profile.infer_column_types(df).collect()}
    assert types == {"order_date": "date", "region": "categorical", "revenue": "numeric"}
    kept = sorted(r.line_id for r in clean.drop_invalid_rows(df).collect())
    assert kept == [1, 2, 3, 4, 5, 8]


def test_imputation_values(spark):
    df = dirty_upload(spark)
    med = {r.column_name: (r.fill_value, r.n_filled) for r in clean.impute_median(df).collect()}
    assert med == {"revenue": (1200.0, 1)}
    mode = {r.column_name: (r.fill_value, r.n_filled) for r in clean.impute_mode(df).collect()}
    assert mode == {"order_date": ("2024-01-05", 1), "region": ("North", 1)}


def test_uploads_without_a_valid_row_have_fills(spark):
    # Made up: every row has one cell that fails its column's type.
    good = dict(revenue="5", cost="5", profit="5", loss="5", units="5")
    df = ledger(spark, [dict(line_id=i, upload_id=1, line_no=i, region="North", **{**good, column: "n/a"}) for i, column in enumerate(good)])
    assert {(r.column_name, r.fill_value, r.n_filled) for r in clean.impute_median(df).collect()} == {(c, 0.0, 0) for c in good}
    assert {(r.column_name, r.fill_value, r.n_filled) for r in clean.approx_median_impute(df).collect()} == {(c, 0.0, 0) for c in good}
    assert [tuple(r) for r in clean.impute_mode(df).collect()] == [(1, "region", "Unspecified", 0)]


def test_exact_median_even_count(spark):
    df = ledger(spark, [dict(line_id=i, upload_id=1, line_no=i, revenue=str(v)) for i, v in enumerate([4, 1, 3, 2])])
    assert clean.impute_median(df).collect()[0].fill_value == 2.5


def test_duplicates_and_basic_clean(spark):
    df = dirty_upload(spark)
    dup = {r.line_id: r.n_copies for r in clean.drop_duplicate_rows(df).collect()}
    assert dup[1] == 2 and 8 not in dup and sum(dup.values()) == 8
    cleaned = {r.line_id: r.region for r in clean.basic_clean(df).collect()}
    assert cleaned[2] == "North" and 8 not in cleaned and len(cleaned) == 7


def test_quality_report(spark):
    rep = profile.upload_quality_report(dirty_upload(spark)).collect()[0]
    assert rep.robustness == "warning" and rep.diversity == "warning"
    assert (rep.cleanliness, rep.completeness, rep.consistency) == ("fail", "warning", "pass")
    assert rep.status == "red" and rep.score == 100 - 40 * 1 - 15 * 3
    unclean = profile.unclean_rows(dirty_upload(spark)).collect()[0]
    assert (unclean.n_rows, unclean.distinct_valid) == (8, 2)


def test_summary_statistics_quartiles(spark):
    vals = [5, 1, 3, 2, 4, 10]
    df = ledger(spark, [dict(line_id=i, upload_id=1, line_no=i, revenue=str(v), region="A" if i % 2 else "B")
                        for i, v in enumerate(vals)])
    stats = {r.column_name: r for r in profile.summary_statistics(df).collect()}
    s = sorted(vals)

    def q(p):
        pos = p * (len(s) - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        return s[lo] + (s[hi] - s[lo]) * (pos - lo)
    rev = stats["revenue"]
    assert (rev.p25, rev.p50, rev.p75) == (q(0.25), q(0.5), q(0.75))
    assert rev["count"] == 6 and rev.min == 1 and rev.max == 10
    reg = stats["region"]
    assert (reg["count"], reg.unique, reg.top, reg.freq) == (6, 2, "A", 3)


def test_explorer_ops(spark):
    df = dirty_upload(spark)
    values = [r.value for r in explore.dimension_values(df).collect()]
    assert values == ["North", "South", "West"]
    drill = sorted(r.line_id for r in explore.filter_drill(df, [("region", "North")]).collect())
    assert drill == [1, 2, 8]
    blank = sorted(r.line_id for r in explore.filter_drill(df, [("region", "")]).collect())
    assert blank == [5]
    top = [(r.line_id, r.rank) for r in explore.sorted_rows(df).orderBy("rank").collect()]
    assert top[:3] == [(1, 1), (2, 2), (8, 3)] and top[-1][0] == 6
    keys = {r.key: r.primary for r in explore.monthly_series(df).collect()}
    assert keys["2024-01"] == 3600.0 and keys["Unknown"] == 300.0 and keys["soon"] == 400.0


def test_quantiles_equal_interpolation(spark):
    """Also where all values lie in one bin, repeat, or have both signs."""
    chooser = np.random.default_rng(4)
    groups = {1: [float((i * 37) % 101) for i in range(58)], 2: [7.0], 3: [*(1e6 + chooser.random(200) / 1e3)], 4: [0.0] * 90 + [-5.5, 3.25],
              5: [*chooser.normal(0, 1e5, 999).round(2)], 6: [-1e300, 1e300, 1e-300]}
    rows = spark.createDataFrame([(g, float(v)) for g, values in groups.items() for v in values] + [(1, None), (7, None)], "g BIGINT, v DOUBLE")
    quantiles = {"p25": 0.25, "p50": 0.5, "p90": 0.9, "last": 1.0}
    found = {r.g: r for r in exact_quantiles(rows.groupBy("g", "v").agg(F.count("*").alias("n")), ["g"], "v", quantiles).collect()}
    assert found.keys() == groups.keys()
    for g, values in groups.items():
        assert [found[g][name] for name in quantiles] == pytest.approx([np.quantile(values, q) for q in quantiles.values()])


def test_trend_line_counts_gaps(spark):
    days = ["2024-01-05", "2024-02-05", "2024-03-05", "2024-04-05", "2024-05-05", "2024-08-05"]
    df = ledger(spark, [dict(line_id=i, upload_id=1, line_no=i, order_date=d, revenue=str(100 + 10 * m))
                        for i, (d, m) in enumerate(zip(days, (0, 1, 2, 3, 4, 7)))]
                + [dict(line_id=99, upload_id=2, line_no=1, order_date="2024-01-05", revenue="5")])
    got = {r.upload_id: r for r in kpis.revenue_trend_line(df).collect()}
    assert got[1].n_periods == 6 and got[1].slope == pytest.approx(10) and got[1].r2 == pytest.approx(1)
    assert got[1].forecast == pytest.approx([180, 190, 200, 210])
    assert got[2].n_periods == 1 and got[2].slope is None and got[2].forecast is None


def test_outliers_are_capped_once_and_listed(spark):
    from tabsight.operators import outliers
    cells = ["10", "11", "12", "13", "$1,000", None]
    df = ledger(spark, [dict(line_id=i, upload_id=1, line_no=i, revenue=c, units="few") for i, c in enumerate(cells)])
    capped = outliers.cap_outliers(df)
    by_id = {r.line_id: r for r in capped.collect()}
    assert len(by_id) == 6 and by_id[4].revenue == 16.0 and by_id[0].revenue == 10.0 and by_id[5].revenue is None
    assert by_id[0].units is None and by_id[0].units_text == "few"
    assert [tuple(r) for r in outliers.list_outliers(capped).collect()] == [(4, 1, "revenue", 1000.0, 8.0, 16.0, 16.0)]


def test_explorer_view_filters_then_groups(spark):
    df = ledger(spark, [dict(line_id=i, upload_id=1, line_no=i, region=g, product=p, revenue=r, cost="1")
                        for i, (g, p, r) in enumerate([("North", "a", "5"), (" North", "b", "7"), ("South", "a", "90"),
                                                       ("North", None, "1"), ("North", "a", "3")])])
    got = [(r.key, r.rank, r.primary, r.secondary, r.chart, r.value_type)
           for r in explore.explorer_view(df).orderBy("rank").collect()]
    assert got == [("a", 1, 8.0, 2.0, "pie", "currency"), ("b", 2, 7.0, 1.0, "pie", "currency"),
                   ("Unknown", 3, 1.0, 1.0, "pie", "currency")]


def test_cleaned_report_uses_only_clean_rows(spark):
    from tabsight.plans.cleaned_reports import report_cleaned_ledgers
    rows = [dict(line_id=i, upload_id=1, line_no=i, region="North", cost=str(i), units="2") for i in range(1, 10)]
    rows += [dict(line_id=20, upload_id=1, line_no=20, region="South", cost="junk", units="2"),
             dict(line_id=21, upload_id=1, line_no=21, region="North", cost="9", units="2")]
    df = ledger(spark, rows)
    r = report_cleaned_ledgers(df, clean.clean_uploads(df)).collect()[0]
    assert (r.status, r.n_clean, r.revenue, r.expenses, r.orders) == ("ok", 9, 45.0, 45.0, 18.0)
    assert r.top_region == "North" and r.top_product is None and len(r.forecast) == 5


def test_product_segments_separate_groups(spark):
    from tabsight.operators.products import segment_products
    sizes = {"rare": (1, "10", "9"), "often": (40, "10", "9"), "dear": (1, "90000", "9"), "thin": (1, "10", "-9")}
    rows = [dict(upload_id=1, product=f"{kind}{k}", revenue=rev, profit=p)
            for kind, (n, rev, p) in sizes.items() for k in range(3) for _ in range(n)]
    df = ledger(spark, [dict(r, line_id=i, line_no=i) for i, r in enumerate(rows)])
    got = {r["product"]: r.segment for r in segment_products(df).collect()}
    assert len(got) == 12 and len({got[f"{kind}0"] for kind in sizes}) == 4
    assert all(got[f"{kind}{k}"] == got[f"{kind}0"] for kind in sizes for k in range(3))
    assert segment_products(df.limit(0)).count() == 0


def test_rows_meet_facts_of_their_upload_in_slices(spark):
    df = ledger(spark, [dict(line_id=1, upload_id=1, line_no=1, revenue="1")])
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = profile.unclean_rows(df)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "SortMergeJoin [upload_id" in plan and "_slice" in plan
