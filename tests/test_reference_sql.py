"""Each job against its reference SQL (DuckDB) on the sf0.01 and odd tables, as multisets."""

import collections
import datetime
import decimal
import math

import duckdb
import pytest

from stratalake import jobs
from stratalake.plans.sql import available, reference_sql

# Load times cannot be known in advance, so they are left out of the comparison.
UNCOMPARED_COLUMNS = {"LOAD_TS"}


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        # A large number's ninth decimal is beyond what a double holds.
        return "nan" if math.isnan(v) else round(v, 9) if abs(v) < 10_000 else float(f"{v:.13g}")
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9) if abs(v) < 10 ** 15 else str(v)
    if isinstance(v, int):
        return round(float(v), 9)
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = str(data_root / request.param) if request.param != "odd" else str(data_root / "odd")
    con = duckdb.connect()
    for t in ["feed_batches", "customer_feed", "order_feed", "store_accounts"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", [n for n in available() if hasattr(jobs, n)])
def test_job_matches_reference(spark, tables, name):
    folder, con = tables
    df = getattr(jobs, name)(spark, folder)
    df = df.drop(*[c for c in df.columns if c in UNCOMPARED_COLUMNS])
    got = collections.Counter(tuple(_norm(x) for x in r) for r in df.collect())
    res = con.execute(reference_sql(name))
    ref_cols = [d[0] for d in res.description]
    expected = collections.Counter(tuple(_norm(x) for x in r) for r in res.fetchall())
    assert [c.lower() for c in df.columns] == [c.lower() for c in ref_cols]
    assert got == expected
