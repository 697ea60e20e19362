"""CSV records, request bodies, the CSV sink round trip and incremental loads."""

import json
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tabsight.sources import csv_sink, requests
from tabsight.sources.tables import LEDGER_VALUE_COLUMNS, SCHEMAS
from tabsight.streaming import incremental


def csv_lines(spark, uploads):
    rows = [(u, i + 1, body) for u, bodies in uploads.items() for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, SCHEMAS["csv_lines"])


def test_request_validation(spark):
    bodies = ['{"data": [{"a": 1, "b": "x"}, {"a": null, "c": [1]}, 5]}', '{"data": []}', '{"data": 5}',
              '{}', "not json", None, '{"rows": []}']
    reqs = spark.createDataFrame([(i, None, "/analyze", 7, b) for i, b in enumerate(bodies)],
                                 SCHEMAS["api_requests"])
    got = {r.request_id: (r.status, r.reason, r.n_records, r.n_columns)
           for r in requests.validate_analyze_requests(reqs).collect()}
    assert got[0] == (200, None, 3, 3)
    assert got[1] == (400, "data_not_nonempty_array", None, None) and got[2][1] == "data_not_nonempty_array"
    assert all(got[i][1] == "missing_data" for i in (3, 4, 5, 6))
    cells = {(r.record_index, r.key): r.value for r in requests.json_records_scan(reqs).collect()}
    assert len(cells) == 2 * 3 and cells[(0, "b")] == "x" and cells[(1, "a")] is None and cells[(1, "c")] == "[1]"


def test_text_requests(spark):
    lex = spark.createDataFrame([("good", 1), ("bad", -1)], "term STRING, polarity INT")
    bodies = ['{"text": "Good\\u00a0good bad"}', '{"text": "   "}', '{"text": 5}', '{"msg": "x"}', "oops"]
    reqs = spark.createDataFrame([(i, None, "/analyze-text", None, b) for i, b in enumerate(bodies)],
                                 SCHEMAS["api_requests"])
    got = {r.request_id: (r.status, r.reason, r.sentiment) for r in requests.score_text_requests(reqs, lex).collect()}
    assert got == {0: (200, None, "POSITIVE"), 1: (400, "invalid_text", None), 2: (400, "invalid_text", None),
                   3: (400, "missing_text", None), 4: (400, "missing_text", None)}


def _ledger_frame(spark, rows):
    cols = ["line_id", "upload_id", "line_no", "received_at"] + LEDGER_VALUE_COLUMNS
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], SCHEMAS["ledger_rows"])


def test_csv_round_trip(spark, scratch_dir):
    # Made-up cells with commas, quotes, line breaks, padding and non-ASCII letters.
    cells = ['a,b', 'say "hi"', 'two\nlines', '  padded  ', 'Île', '', None, 'cr\rx']
    rows = [dict(line_id=i, upload_id=1 + i % 2, line_no=i, region=c, revenue=str(i)) for i, c in enumerate(cells)]
    df = _ledger_frame(spark, rows)
    path = os.path.join(scratch_dir, "out")
    csv_sink.write_upload_csv(df, path)
    assert sorted(d for d in os.listdir(path) if d.startswith("upload_id=")) == ["upload_id=1", "upload_id=2"]
    back = {r.line_id: r for r in csv_sink.read_upload_csv(spark, path).collect()}
    for i, c in enumerate(cells):
        assert back[i].region == (c if c else None) and back[i].upload_id == 1 + i % 2


def _write_parts(folder, name, table, n_parts):
    os.makedirs(os.path.join(folder, f"{name}.parquet"))
    size = (table.num_rows + n_parts - 1) // n_parts
    for p in range(n_parts):
        pq.write_table(table.slice(p * size, size), os.path.join(folder, f"{name}.parquet", f"part-{p:03d}.parquet"))


def test_ingest_and_monthly_stream_survive_restart(spark, scratch_dir):
    import datetime as dt
    rows = []
    for i in range(60):
        rows.append(dict(line_id=i, upload_id=i % 3, line_no=i, received_at=dt.datetime(2024, 1, 1),
                         order_date=["2024-01-05", "2023/2/1", "junk", "Mar 3, 2024"][i % 4],
                         region=[" North", "north", None, ""][i % 4], revenue=["$10", "n/a", "5"][i % 3]))
    rows += rows[:10]  # redelivered copies
    schema = pa.schema([("line_id", pa.int64()), ("upload_id", pa.int64()), ("line_no", pa.int64()),
                        ("received_at", pa.timestamp("us"))] + [(c, pa.string()) for c in LEDGER_VALUE_COLUMNS])
    table = pa.Table.from_pylist([{k: r.get(k) for k in schema.names} for r in rows], schema=schema)
    src = os.path.join(scratch_dir, "src")
    _write_parts(src, "ledger_rows", table, 4)
    out, ckpt = os.path.join(scratch_dir, "lines"), os.path.join(scratch_dir, "ckpt")
    first = incremental.ingest_ledger_rows(spark, src, out, ckpt)
    again = incremental.ingest_ledger_rows(spark, src, out, ckpt)
    assert first.count() == again.count() == 60
    assert again.select("line_id").distinct().count() == 60
    m_out, m_ckpt = os.path.join(scratch_dir, "monthly"), os.path.join(scratch_dir, "mckpt")
    incremental.stream_monthly_revenue(spark, src, m_out, m_ckpt)
    streamed = incremental.stream_monthly_revenue(spark, src, m_out, m_ckpt)
    batch = incremental.monthly_revenue(_ledger_frame(spark, rows))
    assert sorted(map(tuple, streamed.collect()), key=lambda t: t[:2]) == \
        sorted(((r.month, r.region, r.revenue, r.n_rows) for r in batch.collect()), key=lambda t: t[:2])


def test_label_store_is_idempotent_and_order_free(spark, scratch_dir):
    import datetime as dt
    log = spark.createDataFrame(
        [(1, "POSITIVE", dt.datetime(2024, 1, 1), "a"), (1, "negative", dt.datetime(2024, 3, 1), "b"),
         (2, None, dt.datetime(2024, 1, 1), "c"), (2, "Neutral ", dt.datetime(2024, 1, 1), "d")],
        SCHEMAS["feedback_labels"])
    b1, b2 = log.where("feedback_id = 1 AND annotator = 'b'"), log.where("NOT (feedback_id = 1 AND annotator = 'b')")
    s1 = incremental.LabelStore(spark, os.path.join(scratch_dir, "s1"))
    s1.merge(b1, 0)
    s1.merge(b2, 1)
    s1.merge(b2, 1)
    s2 = incremental.LabelStore(spark, os.path.join(scratch_dir, "s2"))
    s2.merge(b2, 0)
    s2.merge(b1, 1)
    s2.merge(log, 2)
    one = sorted(map(tuple, s1.current().collect()))
    assert one == sorted(map(tuple, s2.current().collect()))
    assert [(r[0], r[1], r[4]) for r in one] == [(1, "NEGATIVE", 2), (2, "NEUTRAL", 2)]


def test_request_bodies_keep_json_types(spark):
    # Made-up bodies that look like record sets but aren't, and numbers in unusual forms.
    bodies = ['{"data": "[1,2]"}', "{'data': [1]}", '{"data": [1]} junk', '{"data": null}',
              '{"data": ["{\\"a\\":1}", {"n": 1.50, "e": 1e3, "t": "x, 12, y", "l": [1, 2], "d": 12345678901234567890.1234567890, "m": -5}]}']
    reqs = spark.createDataFrame([(i, None, "/analyze", 7, b) for i, b in enumerate(bodies)], SCHEMAS["api_requests"])
    found = {r.request_id: (r.status, r.reason, r.n_records) for r in requests.validate_analyze_requests(reqs).collect()}
    assert found == {0: (400, "data_not_nonempty_array", None), 1: (400, "missing_data", None), 2: (400, "missing_data", None),
                     3: (400, "data_not_nonempty_array", None), 4: (200, None, 2)}
    cells = {(r.record_index, r.key): r.value for r in requests.json_records_scan(reqs).collect()}
    assert cells == {(1, "n"): "1.50", (1, "e"): "1e3", (1, "t"): "x, 12, y", (1, "l"): "[1,2]",
                     (1, "d"): "12345678901234567890.1234567890", (1, "m"): "-5"}


def test_request_bodies_with_repeated_keys_and_broken_ends(spark):
    # Made-up bodies; the last key of a name counts.
    bodies = ['{"data": 5, "data": [{"a": 1, "a": 2.0}, [7], {"b": {"x": [1.0, null, "\\u00e9 "]}}]}', '{"data": [1,]}', '{"data": [1] "x": 2}',
              '{"data": [NaN]}', '{"data": [1]', ' {"x": {"data": [1]}} ', '[{"data": [1]}]', '{"data": [{}]}\n', '{1: 2, "data": [1]}']
    reqs = spark.createDataFrame([(i, None, "/analyze", 7, b) for i, b in enumerate(bodies)], SCHEMAS["api_requests"])
    found = {r.request_id: (r.reason, r.n_records, r.n_columns) for r in requests.validate_analyze_requests(reqs).collect()}
    assert found == {0: (None, 3, 2), 7: (None, 1, 0)} | {i: ("missing_data", None, None) for i in (1, 2, 3, 4, 5, 6, 8)}
    cells = {(r.record_index, r.key): r.value for r in requests.json_records_scan(reqs).collect()}
    assert cells == {(0, "a"): "2.0", (0, "b"): None, (2, "a"): None, (2, "b"): '{"x":[1.0,null,"é "]}'}


def test_reading_a_body_grows_with_its_records():
    def steps(n):
        body = json.dumps({"data": [{"a": i, "b": "x" * 20} for i in range(n)]})
        began = time.process_time()
        assert sum(1 for _ in requests._scan_body(body)) == n + 1
        return time.process_time() - began

    steps(1000)
    assert steps(100_000) < 30 * steps(10_000)


def test_text_requests_with_a_long_lexicon(spark):
    terms = spark.range(50000).selectExpr("concat('w', translate(cast(id as string), '0123456789', 'abcdefghij')) as term", "1 as polarity")
    terms = terms.union(spark.createDataFrame([("bad", -1)], "term string, polarity int"))
    bodies = ['{"text": "bad"}', '{"text": "wb wc bad"}', "{'text': 'bad'}", '{"text": "bad"} junk']
    reqs = spark.createDataFrame([(i, None, "/analyze-text", None, b) for i, b in enumerate(bodies)], SCHEMAS["api_requests"])
    found = {r.request_id: (r.status, r.sentiment) for r in requests.score_text_requests(reqs, terms).collect()}
    assert found == {0: (200, "NEGATIVE"), 1: (200, "POSITIVE"), 2: (400, None), 3: (400, None)}


def test_later_label_batches_are_added(spark, scratch_dir):
    import datetime as dt
    store = incremental.LabelStore(spark, os.path.join(scratch_dir, "labels"))
    for number in (1, 2, 1):
        store.merge(spark.createDataFrame([(number, "POSITIVE", dt.datetime(2024, 1, number), "a")], SCHEMAS["feedback_labels"]))
    assert sorted(r[0] for r in store.current().collect()) == [1, 2]
