"""One sales table from uploads of all formats, and other results checked on small made-up uploads."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tabsight.functions.cells import plain_number
from tabsight.operators import clean
from tabsight.plans.sales_records import unify_sales_records
from tabsight.sources.tables import LEDGER_VALUE_COLUMNS, SCHEMAS

LEDGER_SCHEMA = "line_id BIGINT, upload_id BIGINT, line_no BIGINT, " + ", ".join(f"{c} STRING" for c in LEDGER_VALUE_COLUMNS)


def ledger(spark, rows):
    names = ["line_id", "upload_id", "line_no", *LEDGER_VALUE_COLUMNS]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], LEDGER_SCHEMA)


def test_sales_records_of_all_formats(spark):
    # Uploads, files and requests are made up for this test.
    kinds = [(1, "ledger", "rows"), (2, "ledger", "csv"), (3, "ledger", "json"), (4, "feedback", "csv"), (5, "ledger", "csv")]
    uploads = spark.createDataFrame([(i, None, k, f, None, None) for i, k, f in kinds], SCHEMAS["uploads"])
    lines = ledger(spark, [dict(line_id=10, upload_id=1, line_no=1, order_date="1/5/2024", region=" North ", revenue="$1,000", cost="400"),
                           dict(line_id=11, upload_id=1, line_no=2, revenue="n/a", cost="5", product=" ")])
    files = {2: ["Txn Date,Turnover,Profit,Item,Cost", "2024-02-01,$20,-3, Tea ,9", "2024-02-30,x,1,,", "2024-03-01,7,,A,1", ",5,2,B,1", ",6,2,B,1", ",6,2,B,1"],
             4: ["Sales", "1"], 5: ["Note,Amount", "a,5", "b,$7"]}
    csv = spark.createDataFrame([(u, n + 1, body) for u, bodies in files.items() for n, body in enumerate(bodies)], SCHEMAS["csv_lines"])
    bodies = [(100, 3, json.dumps({"data": [{"qty": 2, "Sales": 5.5}, "skipped", {"Sales": "$4", "returns": 1, "City": "Rome"}]})),
              (101, 3, json.dumps({"data": []})), (102, None, json.dumps({"data": [{"Sales": 1}]}))]
    requests = spark.createDataFrame([(i, None, "/analyze", u, b) for i, u, b in bodies], SCHEMAS["api_requests"])

    got = {(r.format, r.source_id, r.record_no): tuple(r)[3:] for r in unify_sales_records(uploads, lines, csv, requests).collect()}
    assert got == {
        ("rows", 1, 10): (1, dt.date(2024, 1, 5), "North", None, None, 1000.0, 400.0, 600.0, 0.0, 0.0),
        ("rows", 1, 11): (1, None, None, None, None, 0.0, 5.0, -5.0, 5.0, 0.0),
        ("csv", 2, 2): (2, dt.date(2024, 2, 1), None, None, "Tea", 20.0, 9.0, -3.0, 3.0, 0.0),
        ("csv", 2, 3): (2, None, None, None, None, 0.0, 0.0, 1.0, 0.0, 0.0),
        ("csv", 2, 4): (2, dt.date(2024, 3, 1), None, None, "A", 7.0, 1.0, 0.0, 0.0, 0.0),
        ("csv", 2, 5): (2, None, None, None, "B", 5.0, 1.0, 2.0, 0.0, 0.0),
        ("csv", 2, 6): (2, None, None, None, "B", 6.0, 1.0, 2.0, 0.0, 0.0),
        ("csv", 2, 7): (2, None, None, None, "B", 6.0, 1.0, 2.0, 0.0, 0.0),
        ("csv", 5, 2): (5, None, None, None, None, 5.0, 0.0, 5.0, 0.0, 0.0),
        ("csv", 5, 3): (5, None, None, None, None, 7.0, 0.0, 7.0, 0.0, 0.0),
        ("json", 100, 0): (3, None, None, None, None, 5.5, 0.0, 5.5, 0.0, 2.0),
        ("json", 100, 2): (3, None, "Rome", None, None, 4.0, 0.0, 3.0, 1.0, 0.0),
    }
    assert unify_sales_records(uploads.limit(0), lines, csv, requests).count() == 0


def test_numbers_are_cleaned_to_plain_text(spark):
    values = spark.createDataFrame([(v,) for v in (12000000.0, 0.5, 0.0, -0.0, 100.0, -2.25, 1e30, 1e-20, None)], "v DOUBLE")
    assert [r.t for r in values.select(plain_number(F.col("v")).alias("t")).collect()] == [
        "12000000", "0.5", "0", "0", "100", "-2.25", "1.0E30", "1.0E-20", None]


def test_clean_uploads_and_audit(spark):
    revenue = ["$12,000,000", "12%", None, "12", "7", "oops"]
    df = ledger(spark, [dict(line_id=i, upload_id=1, line_no=i, revenue=v, region=" North" if i else "N") for i, v in enumerate(revenue, 1)])
    got = {r.line_id: (r.revenue, r.region) for r in clean.clean_uploads(df).collect()}
    # The gap gets the median 12, so its row repeats the second one, as the fourth does.
    assert got == {1: ("12000000", "North"), 2: ("12", "North"), 5: ("7", "North")}
    audit = clean.cleaning_audit(df).collect()[0]
    assert (audit.n_input, audit.n_output, audit.invalid_rows, audit.duplicates_removed, audit.imputed_cells) == (6, 3, 1, 2, 1)
