"""Estimates, samples and linked groups, checked against exact answers computed with DuckDB."""

import collections
import math
from decimal import Decimal

import duckdb
import pytest

from stratalake import jobs
from stratalake.plans.sql import reference_sql


@pytest.fixture(scope="module")
def exact(data_root):
    folder = str(data_root / "sf0.01")
    con = duckdb.connect()
    for t in ["feed_batches", "customer_feed", "order_feed"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    prelude = reference_sql("upsert_orders").rsplit("SELECT * FROM cur_orders", 1)[0]
    return folder, con, prelude


def _within(est, true, rel=0.05):
    return abs(est - true) <= (1 if true < 20 else rel * true)


def test_distinct_customers_by_day(spark, exact):
    folder, con, prelude = exact
    truth = {r[0]: (r[1], r[2]) for r in con.execute(
        prelude + "SELECT ORDER_DATE, count(*), count(DISTINCT CUSTOMER_ID) FROM cur_orders GROUP BY 1").fetchall()}
    got = jobs.approx_distinct_customers_by_day(spark, folder).collect()
    assert len(got) == len(truth)
    for r in got:
        orders, distinct = truth[r.ORDER_DATE]
        assert r.orders == orders and _within(r.customers_est, distinct)


def test_amount_quantiles_rank_error(spark, exact):
    folder, con, prelude = exact
    amounts = collections.defaultdict(list)
    for country, amount in con.execute(prelude + "SELECT COUNTRY, AMOUNT FROM known_done").fetchall():
        amounts[country].append(amount)
    for r in jobs.approx_amount_quantiles(spark, folder).collect():
        values = sorted(amounts[r.COUNTRY])
        n = len(values)
        assert r.orders == n
        e = math.ceil(0.01 * n)
        for p, v in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            assert v in values
            below = sum(1 for x in values if x < v)
            at_most = sum(1 for x in values if x <= v)
            assert below <= p * n + e and at_most >= p * n - e


def test_heavy_hitters(spark, exact):
    folder, con, prelude = exact
    counts = dict(con.execute(prelude + "SELECT CUSTOMER_ID, count(*) FROM cur_orders GROUP BY 1").fetchall())
    total = sum(counts.values())
    got = {r.CUSTOMER_ID: r.orders_est for r in jobs.approx_top_customers(spark, folder).collect()}
    for cid, c in counts.items():
        if c > 0.005 * total:
            assert cid in got
        if c < 0.0025 * total:
            assert cid not in got
    for cid, est in got.items():
        assert abs(est - counts[cid]) <= 0.001 * total
    assert Decimal(1) in got


def test_feed_profile_estimates(spark, exact):
    folder, con, _ = exact
    got = jobs.approx_feed_profile(spark, folder).collect()
    assert len(got) == 12
    for r in got:
        rows, nulls, distinct = con.execute(
            f"SELECT count(*), count(*) - count({r.column_name}), count(DISTINCT {r.column_name}) "
            f"FROM {r.table_name}").fetchone()
        assert (r.row_count, r.null_count) == (rows, nulls)
        assert _within(r.distinct_est, distinct)


def test_stratified_sample(spark, exact):
    folder, con, prelude = exact
    rows = {r[0]: r for r in con.execute(
        prelude + "SELECT ORDER_ID, CUSTOMER_ID, COUNTRY, ORDER_DATE, AMOUNT FROM known_done").fetchall()}
    sample = jobs.sample_orders_by_country(spark, folder).collect()
    again = jobs.sample_orders_by_country(spark, folder).repartition(3).collect()
    assert sorted(tuple(r) for r in sample) == sorted(tuple(r) for r in again)
    ids = [r.ORDER_ID for r in sample]
    assert len(ids) == len(set(ids))
    for r in sample:
        assert tuple(r) == rows[r.ORDER_ID]
    per_country = collections.Counter(r[2] for r in rows.values())
    got = collections.Counter(r.COUNTRY for r in sample)
    for country, n in per_country.items():
        f = 0.01
        assert abs(got[country] - f * n) <= 4 * math.sqrt(n * f * (1 - f))
        if f * n >= 10:
            assert got[country] >= 1


def test_shared_mailboxes_match_union_find(spark, exact):
    folder, con, prelude = exact
    links = con.execute(prelude + "SELECT CUSTOMER_ID, lower(regexp_replace(EMAIL, '^\\s+|\\s+$', '', 'g')) "
                        "FROM cust_lines").fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_mail = {}
    for cid, mail in links:
        find(cid)
        if mail:
            if mail in by_mail:
                a, b = find(cid), find(by_mail[mail])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                by_mail[mail] = cid
    groups = collections.defaultdict(set)
    for cid in list(parent):
        groups[find(cid)].add(cid)
    expected = {cid: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for cid in g}
    got = {r.CUSTOMER_ID: (r.group_id, r.group_size) for r in jobs.shared_email_customers(spark, folder).collect()}
    assert got == expected
