from pyspark.sql import functions as F

from tabsight.functions.cells import normalize_ws, parse_date, parse_number, trim_ws


def _eval(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, s STRING")
    return [r.out for r in df.select("i", expr(F.col("s")).alias("out")).orderBy("i").collect()]


def test_parse_number_accepts_money_and_percent(spark):
    values = ["$1,200.50", "12%", " 7 ", "-$4.48", "1e3", "+.5", "1 000"]
    assert _eval(spark, values, parse_number) == [1200.5, 12.0, 7.0, -4.48, 1000.0, 0.5, 1000.0]


def test_parse_number_rejects_junk(spark):
    values = ["n/a", "NaN", "inf", "1d", "(300)", "$", "", None, "1e400", "12 USD", "-"]
    assert _eval(spark, values, parse_number) == [None] * len(values)


def test_comma_decimal_reads_as_thousands(spark):
    assert _eval(spark, ["1.234,50"], parse_number) == [1.2345]


def test_parse_date_layouts(spark):
    import datetime as dt
    day = dt.date(2024, 1, 5)
    values = ["2024-01-05", "2024/1/5", "1/5/2024", "Jan 5, 2024", "JAN 5, 2024",
              "2024-01-05T23:10:00Z", " 2024-01-05\t"]
    assert _eval(spark, values, parse_date) == [day] * len(values)
    assert _eval(spark, ["2024-01"], parse_date) == [dt.date(2024, 1, 1)]


def test_parse_date_rejects_impossible_days(spark):
    values = ["soon", "2024-02-30", "13/45/2024", "12345", "0000-00-00", "0000-01-01", "2023-02-29",
              "2024", "#REF!", "", None]
    assert _eval(spark, values, parse_date) == [None] * len(values)


def test_whitespace_rules(spark):
    # Made-up cells with NUL, U+001C, NBSP and tabs.
    values = ["\ta  b\x00c\x1cd  ", "   ", "x", None]
    assert _eval(spark, values, normalize_ws) == ["a b c d", "", "x", None]
    assert _eval(spark, [" 　North\t"], trim_ws) == ["North"]


def test_whitespace_between_other_letters(spark):
    # Made-up text: every kind of white space between letters outside ASCII.
    assert _eval(spark, ["ä  é　 \u0085~!​"], normalize_ws) == ["ä é ~!​"]
