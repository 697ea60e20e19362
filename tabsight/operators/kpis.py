"""Financial metrics, period aggregates, headline KPIs, rankings and the growth forecast.

One upload may hold a third of all rows, so rows are never joined to facts of
their upload before they are aggregated. :func:`metric_sums` adds up every
reading of a measure per (upload, key); which reading an upload's columns call
for is decided afterwards on those sums (:func:`choose_metrics`). Top-k lists
use ``row_number() <= k``, which Spark turns into a per-task group limit before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsight.functions.cells import month_ordinal, number_or_zero, parse_date, trimmed_or_null
from tabsight.operators.periods import period_mode_expr, with_row_buckets
from tabsight.plans.ranking import join_upload_facts, last_slice

# Fallbacks of the growth model.
GROWTH_FEW_PERIODS = 1 + 0.15 * 0.65   # under two periods
GROWTH_FEW_POSITIVE = 1.1              # under two positive periods
GROWTH_MIN, GROWTH_MAX = 0.9, 1.5
FORECAST_HORIZON = 5
METRICS = ["revenue", "profit", "loss", "orders"]
DIMENSIONS = ("region", "category", "product")


def metric_columns() -> dict[str, Column]:
    rev = number_or_zero("revenue")
    exp = number_or_zero("cost")
    loss_cell = number_or_zero("loss")
    profit = (F.when(F.col("_has_profit"), number_or_zero("profit"))
               .when(F.col("_has_loss"), rev - loss_cell)
               .otherwise(rev - exp))
    loss = F.when(F.col("_has_loss"), loss_cell).otherwise(F.greatest(-profit, F.lit(0.0)))
    return {"revenue": rev, "expenses": exp, "profit": profit, "loss": loss, "sales": rev,
            "orders": number_or_zero("units")}


def financial_metrics(lines: DataFrame) -> DataFrame:
    """Revenue, expenses, profit, loss, sales and orders of every ledger row."""
    flags = lines.groupBy("upload_id").agg((F.count("profit") > 0).alias("_has_profit"),
                                           (F.count("loss") > 0).alias("_has_loss"), last_slice())
    return join_upload_facts(lines, flags).withColumns(metric_columns()).select(
        "line_id", "upload_id", *SUMMED)


SUMMED = ["revenue", "expenses", "profit", "loss", "sales", "orders"]


def metric_sums(rows: DataFrame, *keys: str, dimensions: tuple[str, ...] = ()) -> DataFrame:
    """Per (upload, keys): row count and the sum of every reading of the measures.

    ``rows`` holds the raw money cells. Profit is read from its own column or
    derived from the others, and loss likewise; all readings are summed. With
    ``dimensions`` the same aggregation also gives sums for each trimmed value of
    each of them: their name is in ``dimension``, null for the sums over all
    rows, and ``value`` is null for missing cells. ``_cells_<name>`` counts cells that
    aren't null.
    """
    labels = [c for d in dimensions for c in (trimmed_or_null(d).alias(d), F.col(d).alias(f"_raw_{d}"))]
    parsed = rows.select("upload_id", *keys, *labels, "profit", "loss", number_or_zero("revenue").alias("_r"),
                         number_or_zero("cost").alias("_c"), number_or_zero("profit").alias("_p"),
                         number_or_zero("loss").alias("_l"), number_or_zero("units").alias("_u"))
    plain = ["upload_id", *keys]
    grouped = parsed.groupingSets([plain, *([*plain, d] for d in dimensions)], *plain, *dimensions) if dimensions else parsed.groupBy(*plain)
    named = [F.coalesce(*[F.when(F.grouping(d) == 0, d) for d in dimensions]).alias("dimension"), F.coalesce(*dimensions, F.lit(None)).alias("value"),
             *[F.count(f"_raw_{d}").alias(f"_cells_{d}") for d in dimensions]] if dimensions else []
    return grouped.agg(
        *named, F.count(F.lit(1)).alias("n_rows"), F.count("profit").alias("_n_profit"), F.count("loss").alias("_n_loss"),
        F.sum("_r").alias("revenue"), F.sum("_c").alias("expenses"), F.sum("_u").alias("orders"),
        F.sum("_p").alias("_profit"), F.sum("_l").alias("_loss"),
        F.sum(F.greatest(-F.col("_p"), F.lit(0.0))).alias("_negative_profit"),
        F.sum(F.greatest(F.col("_c") - F.col("_r"), F.lit(0.0))).alias("_excess_cost")).drop(*dimensions)


def upload_flags(sums: DataFrame) -> DataFrame:
    """Per upload, from all of its :func:`metric_sums`: whether it has a profit and a loss column."""
    return sums.groupBy("upload_id").agg((F.sum("_n_profit") > 0).alias("_has_profit"),
                                         (F.sum("_n_loss") > 0).alias("_has_loss"))


def choose_metrics(sums: DataFrame) -> DataFrame:
    """Replaces the readings by profit, loss and sales; needs the flags of :func:`upload_flags`."""
    profit = (F.when(F.col("_has_profit"), F.col("_profit"))
               .when(F.col("_has_loss"), F.col("revenue") - F.col("_loss"))
               .otherwise(F.col("revenue") - F.col("expenses")))
    loss = (F.when(F.col("_has_loss"), F.col("_loss"))
             .when(F.col("_has_profit"), F.col("_negative_profit")).otherwise(F.col("_excess_cost")))
    return sums.withColumns({"profit": profit, "loss": loss, "sales": F.col("revenue")}).drop(
        "_has_profit", "_has_loss", "_n_profit", "_n_loss", "_profit", "_loss", "_negative_profit", "_excess_cost")


def all_period_sums(lines: DataFrame, dimensions: tuple[str, ...] = ()) -> DataFrame:
    """Per (upload, period) including the null period: sums of every metric and the row count.

    Rows are summed per month first; years and the choice between months,
    years and positions follow from that small table. Only uploads without
    dates have their rows numbered. ``dimensions`` adds sums for their values,
    see :func:`metric_sums`, so that series and rankings share one aggregation.
    """
    rows = lines.select("line_id", "upload_id", "line_no", month_ordinal(parse_date("order_date")).alias("_month"),
                        "revenue", "cost", "profit", "loss", "units", *dimensions)
    by_month = metric_sums(rows, "_month", dimensions=dimensions)
    whole = by_month.where("dimension is null") if dimensions else by_month
    dated = F.sum(F.when(F.col("_month").isNotNull(), F.col("n_rows")).otherwise(0))
    modes = whole.groupBy("upload_id").agg(dated.alias("_n_dated"), F.count("_month").alias("_n_months")).select(
        "upload_id", period_mode_expr().alias("period_mode"))
    year, monthly = F.floor(F.col("_month") / 12), F.col("period_mode") == "month"
    from_dates = by_month.join(modes.where("period_mode != 'position'"), "upload_id").withColumns({
        "period": F.when(monthly, F.format_string("%04d-%02d", year, F.col("_month") % 12 + 1))
                   .otherwise(F.format_string("%04d", year)),
        "period_ord": F.when(monthly, F.col("_month")).otherwise(year)})
    from_dates = from_dates.withColumn("period", F.when(F.col("_month").isNotNull(), F.col("period")))
    buckets = metric_sums(with_row_buckets(rows, modes.where("period_mode = 'position'")), "bucket", dimensions=dimensions)
    from_positions = buckets.withColumns({"period": F.concat(F.lit("P"), F.col("bucket")),
                                          "period_ord": F.col("bucket").cast("long")})
    keys = ["upload_id", "period", "period_ord", *(("dimension", "value") if dimensions else ())]
    readings = [c for c in by_month.columns if c not in (*keys, "_month")]
    sums = (from_dates.select(*keys, *readings).unionByName(from_positions.select(*keys, *readings))
            .groupBy(*keys).agg(*[F.sum(c).alias(c) for c in readings]))
    return choose_metrics(sums.join(upload_flags(whole), "upload_id"))


def totals_from(sums: DataFrame) -> DataFrame:
    return sums.groupBy("upload_id").agg(*[F.sum(m).alias(m) for m in SUMMED], F.sum("n_rows").alias("n_rows"))


def period_sums(lines: DataFrame) -> DataFrame:
    """Per (upload, non-null period): sums of every metric and the row count."""
    return all_period_sums(lines).where(F.col("period").isNotNull())


def profit_loss_by_period(lines: DataFrame) -> DataFrame:
    return (period_sums(lines)
            .select("upload_id", "period", "period_ord", "profit", "loss")
            .orderBy("upload_id", "period_ord"))


def revenue_expenses_by_period(lines: DataFrame) -> DataFrame:
    return (period_sums(lines)
            .select("upload_id", "period", "period_ord", "revenue", "expenses")
            .orderBy("upload_id", "period_ord"))


def _change(cur: Column, prev: Column) -> tuple[Column, Column]:
    """Signed percent change to 1 dp and its trend; 0 and 'neutral' for a zero base or no change."""
    pct = F.round(F.try_divide(F.lit(100.0) * (cur - prev), F.abs(prev)), 1)
    moving = (prev != 0) & (cur != prev)
    change = F.when(moving, pct).otherwise(F.lit(0.0))
    trend = F.when(moving & (pct > 0), "up").when(moving & (pct < 0), "down").otherwise("neutral")
    return change, trend


def latest_two(sums: DataFrame, group_cols: list[str], ord_col: str, value_cols: list[str]) -> DataFrame:
    """Per group, each value in the latest and the previous ordinal (the latest again when alone).

    A top-2 window over the small per-period table.
    """
    w = Window.partitionBy(*group_cols).orderBy(F.col(ord_col).desc())
    top = sums.withColumn("_rk", F.row_number().over(w)).where("_rk <= 2")
    aggs = []
    for v in value_cols:
        aggs += [F.max(F.when(F.col("_rk") == 1, F.col(v))).alias(f"{v}_cur"),
                 F.max(F.when(F.col("_rk") == 2, F.col(v))).alias(f"{v}_prev_raw")]
    out = top.groupBy(*group_cols).agg(*aggs)
    for v in value_cols:
        out = out.withColumn(f"{v}_prev", F.coalesce(F.col(f"{v}_prev_raw"), F.col(f"{v}_cur"))).drop(f"{v}_prev_raw")
    return out


def period_change(lines: DataFrame) -> DataFrame:
    return changes_of(period_sums(lines))


def changes_of(sums: DataFrame) -> DataFrame:
    """The changes of :func:`period_change` from :func:`period_sums`."""
    last = latest_two(sums, ["upload_id"], "period_ord", METRICS)
    rows = last.select("upload_id", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"{m}_cur").alias("cur"), F.col(f"{m}_prev").alias("prev"))
        for m in METRICS])).alias("x")).select("upload_id", "x.*")
    change, trend = _change(F.col("cur"), F.col("prev"))
    return rows.select("upload_id", "metric", "cur", "prev", change.alias("change_pct"), trend.alias("trend"))


def executive_kpis(lines: DataFrame) -> DataFrame:
    """Four headline figures per upload with the latest period's change."""
    # The small per-period table feeds both the totals and the latest change: store it once.
    return headline_of(all_period_sums(lines).checkpoint())


def headline_of(every: DataFrame) -> DataFrame:
    """The figures of :func:`executive_kpis` from :func:`all_period_sums`."""
    totals = totals_from(every)
    sums = every.where(F.col("period").isNotNull()).withColumnRenamed("orders", "orders_sum")
    last = latest_two(sums, ["upload_id"], "period_ord", ["revenue", "profit", "loss", "orders_sum", "n_rows"])
    j = totals.join(last, "upload_id", "left")
    use_rows = F.col("orders") == 0
    vals = {
        "revenue": (F.round("revenue", 2), "revenue_cur", "revenue_prev"),
        "profit": (F.round("profit", 2), "profit_cur", "profit_prev"),
        "loss": (F.round("loss", 2), "loss_cur", "loss_prev"),
    }
    structs = []
    for m, (v, c, p) in vals.items():
        ch, tr = _change(F.coalesce(F.col(c), F.lit(0.0)), F.coalesce(F.col(p), F.lit(0.0)))
        structs.append(F.struct(F.lit(m).alias("metric"), v.cast("double").alias("value"),
                                ch.alias("change_pct"), tr.alias("trend")))
    oc = F.when(use_rows, F.col("n_rows_cur").cast("double")).otherwise(F.col("orders_sum_cur"))
    op = F.when(use_rows, F.col("n_rows_prev").cast("double")).otherwise(F.col("orders_sum_prev"))
    ch, tr = _change(F.coalesce(oc, F.lit(0.0)), F.coalesce(op, F.lit(0.0)))
    orders_value = F.when(use_rows, F.col("n_rows").cast("double")).otherwise(
        F.when(F.col("orders") >= 0, F.floor("orders")).otherwise(F.ceil("orders")).cast("double"))
    structs.append(F.struct(F.lit("orders").alias("metric"), orders_value.alias("value"),
                            ch.alias("change_pct"), tr.alias("trend")))
    return j.select("upload_id", F.explode(F.array(*structs)).alias("x")).select("upload_id", "x.*")


def top_by_sales(lines: DataFrame, key_col: str, k: int) -> DataFrame:
    """Per upload, the k trimmed values of a column with the highest sales, ties to the smaller value.

    Sales don't depend on the upload's columns, so rows are ranked before the
    flags that profit needs are joined.
    """
    sums = metric_sums(lines.withColumn(key_col, trimmed_or_null(key_col)), key_col)
    w = Window.partitionBy("upload_id").orderBy(F.col("revenue").desc(), F.col(key_col).asc())
    top = (sums.where(F.col(key_col).isNotNull()).withColumn("rank", F.row_number().over(w).cast("int"))
               .where(F.col("rank") <= k))
    return choose_metrics(top.join(upload_flags(sums), "upload_id"))


def top_values(every: DataFrame, dimension: str, k: int, by: str = "revenue", name: str | None = None) -> DataFrame:
    """The k highest values of a dimension per upload from :func:`all_period_sums`, ties to the smaller value."""
    sums = (every.where((F.col("dimension") == dimension) & F.col("value").isNotNull()).groupBy("upload_id", F.col("value").alias(name or dimension))
            .agg(*[F.sum(m).alias(m) for m in ("revenue", "sales", "profit", "n_rows")]))
    order = Window.partitionBy("upload_id").orderBy(F.col(by).desc(), F.col(name or dimension))
    return sums.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)


def sales_by_category(lines: DataFrame) -> DataFrame:
    return top_by_sales(lines, "category", 12).select("upload_id", "category", "sales", "rank")


def regional_performance(lines: DataFrame) -> DataFrame:
    return top_by_sales(lines, "region", 10).select("upload_id", "region", "sales", "profit", "rank")


def top_products(lines: DataFrame) -> DataFrame:
    return top_by_sales(lines, "product", 10).select("upload_id", "product", "sales", "profit", "rank")


def product_sales(lines: DataFrame) -> DataFrame:
    """Sales, profit and rows per trimmed product over every upload, each judged by its own upload's columns."""
    sums = metric_sums(lines.withColumn("product", trimmed_or_null("product")), "product")
    judged = choose_metrics(sums.where(F.col("product").isNotNull()).join(upload_flags(sums), "upload_id"))
    return judged.groupBy("product").agg(F.sum("sales").alias("sales"), F.sum("profit").alias("profit"),
                                         F.sum("n_rows").alias("n_rows"))


def all_uploads_top_products(lines: DataFrame, k: int = 10) -> DataFrame:
    top = product_sales(lines).orderBy(F.col("sales").desc(), F.col("product").asc()).limit(k)
    w = Window.orderBy(F.col("sales").desc(), F.col("product").asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def count_top(lines: DataFrame, key_col: str, out_key: str, k: int) -> DataFrame:
    """The k most common trimmed values per upload by row count, ties to the smaller value."""
    counts = (lines.select("upload_id", trimmed_or_null(key_col).alias(out_key)).where(F.col(out_key).isNotNull())
                   .groupBy("upload_id", out_key).agg(F.count(F.lit(1)).alias("value")))
    w = Window.partitionBy("upload_id").orderBy(F.col("value").desc(), F.col(out_key).asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def composition(lines: DataFrame) -> DataFrame:
    return count_top(lines, "category", "label", 5).select(
        "upload_id", "label", "value", F.col("rank").cast("int"))


def distribution(lines: DataFrame) -> DataFrame:
    return count_top(lines, "region", "category", 8).select(
        "upload_id", "category", "value", F.col("rank").cast("int"))


def period_trend(lines: DataFrame) -> DataFrame:
    """Revenue per period, or rows per period when the upload's revenue sums to 0."""
    return trend_of(all_period_sums(lines).checkpoint())


def trend_of(every: DataFrame) -> DataFrame:
    """The series of :func:`period_trend` from :func:`all_period_sums`."""
    totals = totals_from(every).select("upload_id", F.col("revenue").alias("_total"))
    sums = every.where(F.col("period").isNotNull()).join(totals, "upload_id")
    use_rev = F.col("_total") != 0
    return sums.select("upload_id", "period", "period_ord",
                       F.when(use_rev, "revenue").otherwise("rows").alias("measure"),
                       F.when(use_rev, F.col("revenue")).otherwise(F.col("n_rows").cast("double")).alias("value"))


def growth_from_sums(sums: DataFrame) -> DataFrame:
    """Growth rate per upload from its per-period revenue (period_ord, revenue)."""
    w = Window.partitionBy("upload_id").orderBy("period_ord")
    pos = sums.where(F.col("revenue") > 0).withColumn("_prev", F.lag("revenue").over(w))
    ratios = pos.groupBy("upload_id").agg(F.count(F.lit(1)).alias("_n_pos"),
                                          F.avg(F.col("revenue") / F.col("_prev")).alias("_mean_ratio"))
    counts = sums.groupBy("upload_id").agg(F.count(F.lit(1)).cast("int").alias("n_periods"))
    j = counts.join(ratios, "upload_id", "left")
    raw = (F.when(F.col("n_periods") < 2, F.lit(GROWTH_FEW_PERIODS))
            .when(F.coalesce(F.col("_n_pos"), F.lit(0)) >= 2, F.col("_mean_ratio"))
            .otherwise(F.lit(GROWTH_FEW_POSITIVE)))
    fallback = (F.when(F.col("n_periods") < 2, "few_periods")
                 .when(F.coalesce(F.col("_n_pos"), F.lit(0)) >= 2, F.lit(None).cast("string"))
                 .otherwise("few_positive"))
    return j.select("upload_id", "n_periods", raw.cast("double").alias("raw_growth"),
                    F.least(F.greatest(raw, F.lit(GROWTH_MIN)), F.lit(GROWTH_MAX)).cast("double").alias("growth"),
                    fallback.alias("fallback"))


def growth_of(every: DataFrame) -> DataFrame:
    """Growth per upload from :func:`all_period_sums`; uploads whose rows all lack a period get the fallback."""
    g = growth_from_sums(every.where(F.col("period").isNotNull()))
    missing = F.col("n_periods").isNull()
    return every.groupBy("upload_id").agg(F.sum("n_rows").alias("n_rows")).join(g, "upload_id", "left").select(
        "upload_id", "n_rows", F.coalesce("n_periods", F.lit(0)).cast("int").alias("n_periods"),
        F.when(missing, F.lit(GROWTH_FEW_PERIODS)).otherwise(F.col("raw_growth")).alias("raw_growth"),
        F.when(missing, F.lit(GROWTH_FEW_PERIODS)).otherwise(F.col("growth")).alias("growth"),
        F.when(missing, F.lit("few_periods")).otherwise(F.col("fallback")).alias("fallback"))


def growth_rate(lines: DataFrame) -> DataFrame:
    return growth_of(all_period_sums(lines).checkpoint()).drop("n_rows")


def growth_forecast(lines: DataFrame, period_label: str = "Order Date") -> DataFrame:
    """Five points per upload: max(1, floor(rows * g^h)) for h = 0..4 (growth applied to the row count)."""
    return forecast_of(all_period_sums(lines).checkpoint(), period_label)


def forecast_of(every: DataFrame, period_label: str = "Order Date") -> DataFrame:
    """The forecast of :func:`growth_forecast` from :func:`all_period_sums`."""
    j = growth_of(every).withColumn("h", F.explode(F.sequence(F.lit(0), F.lit(FORECAST_HORIZON - 1))))
    label = (F.when(F.col("h") == 0, "Current")
              .when(F.col("h") == 1, F.lit(f"Next {period_label}"))
              .otherwise(F.format_string(f"Next +%d {period_label}", F.col("h"))))
    predicted = F.greatest(F.lit(1), F.floor(F.col("n_rows") * F.pow(F.col("growth"), F.col("h")))).cast("long")
    return j.select("upload_id", F.col("h").cast("int"), label.alias("period"), predicted.alias("predicted"))


def revenue_trend_line(lines: DataFrame, horizon: int = 4) -> DataFrame:
    """Per upload, the least-squares line through revenue per period and its next values.

    Periods count by their ordinal, so a gap of two months is two steps. With
    fewer than two periods there is no line.
    """
    return trend_line_of(all_period_sums(lines), horizon)


def trend_line_of(every: DataFrame, horizon: int = 4) -> DataFrame:
    """The lines of :func:`revenue_trend_line` from :func:`all_period_sums`."""
    x, y = F.col("period_ord").cast("double"), F.when(F.col("period_ord").isNotNull(), F.col("revenue"))
    fit = every.groupBy("upload_id").agg(
        F.count("period_ord").alias("n_periods"), F.regr_slope(y, x).alias("slope"), F.regr_r2(y, x).alias("r2"),
        F.avg(x).alias("_x"), F.avg(y).alias("_y"), F.max(x).alias("_last"), (F.max(y) > F.min(y)).alias("_varies"))
    line = F.transform(F.sequence(F.lit(1), F.lit(horizon)),
                       lambda h: F.col("_y") + F.col("slope") * (F.col("_last") + h - F.col("_x")))
    fitted = F.col("n_periods") >= 2
    return fit.select("upload_id", "n_periods", F.when(fitted, F.col("slope")).alias("slope"),
                      F.when(fitted & F.col("_varies"), F.col("r2")).alias("r2"), F.when(fitted, line).alias("forecast"))


def all_uploads_kpis(lines: DataFrame) -> DataFrame:
    """All-time totals over every upload, with the latest calendar month's change."""
    by_month = metric_sums(lines.withColumn("_m", month_ordinal(parse_date("order_date"))), "_m")
    judged = choose_metrics(by_month.join(upload_flags(by_month), "upload_id"))
    # Rows without a date form a null month; totals add the months up.
    every = judged.groupBy("_m").agg(*[F.sum(m).alias(m) for m in METRICS]).withColumn("_all", F.lit(0))
    totals = every.groupBy("_all").agg(*[F.sum(m).alias(m) for m in METRICS])
    monthly = every.where(F.col("_m").isNotNull())
    last = latest_two(monthly, ["_all"], "_m", METRICS)
    j = totals.join(last, "_all", "left")
    structs = []
    for m in METRICS:
        cur = F.coalesce(F.col(f"{m}_cur"), F.lit(0.0))
        prev = F.coalesce(F.col(f"{m}_prev"), F.lit(0.0))
        ch, tr = _change(cur, prev)
        structs.append(F.struct(F.lit(m).alias("metric"), F.round(F.col(m), 2).cast("double").alias("value"),
                                cur.alias("cur"), prev.alias("prev"), ch.alias("change_pct"), tr.alias("trend")))
    return j.select(F.explode(F.array(*structs)).alias("x")).select("x.*")


def chart_recommendations(lines: DataFrame) -> DataFrame:
    """Chart type, axes and value format per upload for the five executive breakdowns."""
    return charts_of(all_period_sums(lines, DIMENSIONS))


def charts_of(every: DataFrame) -> DataFrame:
    """The choices of :func:`chart_recommendations` from :func:`all_period_sums` with all dimensions."""
    j = every.groupBy("upload_id").agg(F.count(F.when(F.col("dimension").isNull(), F.col("period"))).alias("n_periods"), *[
        F.least(F.count_distinct(F.when(F.col("dimension") == c, F.col("value"))), F.lit(k)).alias(name)
        for c, k, name in (("category", 12, "n_cat"), ("region", 10, "n_reg"), ("product", 10, "n_prod"))])

    def chart(name, n, typ, x, ys):
        return F.struct(F.lit(name).alias("chart"), F.col(n).cast("long").alias("n_points"), typ.alias("type"),
                        F.lit(x).alias("x_key"), F.array(*[F.lit(y) for y in ys]).alias("y_keys"),
                        F.lit("currency").alias("value_type"))

    charts = F.array(
        chart("profitLoss", "n_periods", F.lit("bar"), "period", ["profit", "loss"]),
        chart("revenueExpenses", "n_periods", F.when(F.col("n_periods") > 6, "line").otherwise("bar"),
              "period", ["revenue", "expenses"]),
        chart("salesByCategory", "n_cat", F.when(F.col("n_cat") <= 6, "pie").otherwise("bar_horizontal"),
              "category", ["sales"]),
        chart("regionalPerformance", "n_reg", F.when(F.col("n_reg") <= 10, "bar").otherwise("bar_horizontal"),
              "region", ["sales", "profit"]),
        chart("topProducts", "n_prod", F.lit("bar_horizontal"), "product", ["sales", "profit"]),
    )
    return j.select("upload_id", F.explode(charts).alias("x")).select("upload_id", "x.*")
