"""Every job that has reference SQL must return the same rows as DuckDB running that SQL."""

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from tabsight import jobs
from tabsight.reference_sql import REFERENCE_SQL

FOLDERS = [f for f in os.environ.get("REFERENCE_SQL_FOLDERS", "odd,sf0.001").split(",") if f]


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, (float, decimal.Decimal)):
        v = float(v)
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, int):
        return float(v)
    return v


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


@pytest.fixture(scope="module")
def duck(data_root):
    cons = {}
    for folder in FOLDERS:
        con = duckdb.connect()
        base = os.path.join(data_root, folder)
        for f in os.listdir(base):
            if f.endswith(".parquet"):
                con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(base, f)}')")
        cons[folder] = con
    return cons


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, duck, data_root, folder, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, folder))
    got = _rows(df.collect())
    cur = duck[folder].execute(REFERENCE_SQL[name])
    names = [d[0] for d in cur.description]
    assert sorted(names) == sorted(df.columns)
    want_raw = cur.fetchall()
    order = [names.index(c) for c in df.columns]
    want = _rows([tuple(r[i] for i in order) for r in want_raw])
    assert len(got) == len(want)
    mismatched = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatched, mismatched[:3]
