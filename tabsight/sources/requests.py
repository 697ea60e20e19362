"""Analysis-service request bodies: validation, record extraction and single-text scoring."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsight.functions.cells import normalize_ws
from tabsight.operators.text import NEGATIVE, POSITIVE, in_set, letter_tokens, lexicon_terms
from tabsight.sources.json_bodies import as_text, items, member

ANALYZE_ROUTE = "/analyze"
ANALYZE_TEXT_ROUTE = "/analyze-text"
MISSING, NO_RECORDS = "missing_data", "data_not_nonempty_array"
# Records that leave a task together.
BATCH_RECORDS = 1000

SCAN = "request_id long, upload_id long, reason string, n_records long, n_columns long, record_index int, cells map<string,string>"
_TYPES = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.map_(pa.string(), pa.string())]


def _scan_body(body: str | None) -> Iterator[tuple]:
    """Reason, counts, record index and cells: first a row for the request, then one for each record."""
    span = member(body, "data")
    if span is None or body[span[0]] != "[":
        yield MISSING if span is None else NO_RECORDS, None, None, None, None
        return
    count, keys = 0, {}
    for _, value, _, _ in items(body, span[0]):
        count += 1
        if isinstance(value, dict):
            keys.update(dict.fromkeys(value))
    yield (None, count, len(keys), None, None) if count else (NO_RECORDS, None, None, None, None)
    for index, (_, value, _, _) in enumerate(items(body, span[0])):
        if isinstance(value, dict):
            yield None, None, None, index, [(key, as_text(value.get(key))) for key in keys]


def scan_requests(requests: DataFrame) -> DataFrame:
    """Each '/analyze' request and its records, read in one pass over the bodies.

    A request has a row without ``record_index``, with the ``reason`` if it is
    rejected, else its numbers of records and columns. Every record that is an
    object follows with its ``cells``: the text of each key that any record of the
    request has, in order of first appearance.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in SCAN.split(", ")]
        for batch in batches:
            rows = []
            for request_id, upload_id, body in zip(*batch.columns):
                for row in _scan_body(body.as_py()):
                    rows.append((request_id.as_py(), upload_id.as_py(), *row))
                    if len(rows) == BATCH_RECORDS:
                        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), _TYPES)], names)
                        rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), _TYPES)], names)

    return requests.where(F.col("route") == ANALYZE_ROUTE).select("request_id", "upload_id", "body").mapInArrow(run, SCAN)


def validate_analyze_requests(requests: DataFrame) -> DataFrame:
    """Accept or reject each '/analyze' body; measure accepted record sets."""
    return scan_requests(requests).where("record_index is null").select(
        "request_id", "upload_id", F.when(F.col("reason").isNull(), 200).otherwise(400).alias("status"), "reason", "n_records", "n_columns")


def json_records_scan(requests: DataFrame) -> DataFrame:
    """Cells of accepted record arrays: every object element times the union of its request's keys."""
    return scan_requests(requests).where("record_index is not null").select(
        "request_id", "record_index", F.explode("cells").alias("key", "value"))


def _sent_text(body: str | None) -> tuple[bool, str | None]:
    """Whether a body has a text, and the text if it is a string."""
    span = member(body, "text")
    return span is not None, json.loads(body[slice(*span)]) if span and body[span[0]] == '"' else None


def score_text_requests(requests: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Answer '/analyze-text': reject missing or blank text, else score the cleaned text."""
    reqs = requests.where(F.col("route") == ANALYZE_TEXT_ROUTE)
    reqs = reqs.withColumn("_sent", F.udf(_sent_text, "found boolean, text string")("body"))
    missing, cleaned = ~F.col("_sent.found"), normalize_ws(F.col("_sent.text"))
    invalid = cleaned.isNull() | (cleaned == "")
    pos, neg = lexicon_terms(lexicon)
    toks = letter_tokens(F.lower(cleaned))
    net = (F.size(F.filter(toks, lambda t: in_set(t, pos))) - F.size(F.filter(toks, lambda t: in_set(t, neg))))
    ok = ~missing & ~invalid
    return reqs.select(
        "request_id",
        F.when(ok, 200).otherwise(400).cast("int").alias("status"),
        F.when(missing, "missing_text").when(invalid, "invalid_text").alias("reason"),
        F.when(ok, F.when(net < 0, NEGATIVE).otherwise(POSITIVE)).alias("sentiment"),
        F.when(ok, F.lit(1.0) / (F.lit(1.0) + F.exp(-F.abs(net).cast("double")))).alias("confidence"))
