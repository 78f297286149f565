"""Change points against all possible splits, survival by hand, and sketches against exact counts."""

import random
from datetime import date, timedelta
from decimal import Decimal
from itertools import combinations
from math import log

import pytest

from stratalake import jobs
from stratalake.plans.trends import customer_survival, level_changes, revenue_change_points


def all_splits(values, shortest):
    n = len(values)
    noise = sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (n - 1) / 2
    found = []
    for changes in range(n // shortest):
        for starts in combinations(range(1, n), changes):
            edges = [0, *starts, n]
            if min(b - a for a, b in zip(edges, edges[1:])) >= shortest:
                stretches = [values[a:b] for a, b in zip(edges, edges[1:])]
                squares = sum(sum((v - sum(s) / len(s)) ** 2 for v in s) for s in stretches)
                found.append((round(squares + 2 * log(n) * noise * changes, 6), changes, starts))
    return list(min(found)[2])


def test_level_changes_equal_the_best_of_all_splits():
    draw = random.Random(3)
    for case in range(60):
        values = [draw.randint(0, 20) + 40 * (i > draw.randint(5, 8)) + 30 * (i > 11) * (case % 2) for i in range(16)]
        assert level_changes(values, 3) == all_splits(values, 3)
    assert level_changes([5] * 16, 3) == [] and level_changes([7, 9], 4) == []


def _tables(spark, orders, signup=date(2023, 1, 5)):
    ids = sorted({o[0] for o in orders})
    customers = spark.createDataFrame([(Decimal(c), "US", signup) for c in ids],
                                      "CUSTOMER_ID decimal(38,0), COUNTRY string, SIGNUP_DATE date")
    rows = [(Decimal(i), Decimal(c), day, Decimal(a), "COMPLETED") for i, (c, day, a) in enumerate(orders)]
    return customers, spark.createDataFrame(
        rows, "ORDER_ID decimal(38,0), CUSTOMER_ID decimal(38,0), ORDER_DATE date, AMOUNT decimal(38,0), STATUS string")


def test_planted_shift_is_found_and_a_malformed_amount_moves_nothing(spark):
    monday = date(2023, 1, 2)
    orders = [(1, monday + timedelta(days=7 * w + w % 7), 1000 + 7 * (w % 3) + 2000 * (w >= 60)) for w in range(104)]
    orders.append((1, monday + timedelta(days=200), 10 ** 37))
    got = revenue_change_points(*_tables(spark, orders)).orderBy("from_week").collect()
    assert [(r.from_week, r.to_week) for r in got] == [
        (monday, monday + timedelta(days=7 * 59)), (monday + timedelta(days=7 * 60), monday + timedelta(days=7 * 103))]
    assert got[0].change is None and abs(got[1].change - 2000) < 5


def test_survival_by_hand(spark):
    start = date(2023, 1, 10)
    # 1: lost 90 days after the only order. 2: orders again on day 90 exactly, lost on day 180. 3: watched for 100 days only.
    orders = [(1, start, 500), (2, start, 500), (2, start + timedelta(days=90), 500),
              (3, start + timedelta(days=200), 500), (3, start + timedelta(days=280), 500)]
    got = customer_survival(*_tables(spark, orders), until=start + timedelta(days=300)).orderBy("days").collect()
    assert [(r.days, r.at_risk, r.lost, round(r.survival, 6)) for r in got] == [(90, 3, 1, 0.666667), (180, 1, 1, 0.0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customers_of_any_range_are_close_to_exact(spark, data_root, folder):
    path = str(data_root / folder)
    got = jobs.distinct_customers_any_range(spark, path).collect()
    seen = {}
    for r in jobs.Layers(spark, path).current_orders().select("CUSTOMER_ID", "ORDER_DATE").collect():
        seen.setdefault(r.ORDER_DATE.replace(day=1), []).append(r.CUSTOMER_ID)
    assert len(got) == 300

    def close(estimate, exact, of):
        return abs(estimate - exact) <= (1 if of < 20 else 0.05 * of)

    for r in got:
        within = [ids for month, ids in seen.items() if r.from_month <= month <= r.to_month]
        exact = len({c for ids in within for c in ids})
        first, last = set(seen.get(r.from_month, [])), set(seen.get(r.to_month, []))
        assert r.orders == sum(map(len, within)) and close(r.customers_est, exact, exact)
        assert close(r.both_est, len(first & last), len(first | last))
