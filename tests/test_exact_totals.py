"""Reports on hand-written orders, with totals typed from what the report promises."""

import datetime
import decimal
from stratalake.plans.reports import (amount_band_histogram, customer_running_total, order_amount_outliers, order_gap_days,
                                      rfm_segments, top_customers_by_revenue, top_customers_per_country)

BIG = 6 * 10 ** 37


def test_totals_beyond_38_digits_rank_first(spark):
    day = datetime.date(2024, 1, 1)
    orders = spark.createDataFrame(
        [(decimal.Decimal(i), decimal.Decimal(c), day, decimal.Decimal(a), "COMPLETED")
         for i, (c, a) in enumerate([(1, BIG), (1, BIG), (2, BIG), (3, 500), (4, -5), (5, BIG), (5, BIG), (5, 1)])],
        "ORDER_ID decimal(38,0), CUSTOMER_ID decimal(38,0), ORDER_DATE date, AMOUNT decimal(38,0), STATUS string")
    customers = spark.createDataFrame(
        [(decimal.Decimal(c), "F", "L", "US") for c in range(1, 6)],
        "CUSTOMER_ID decimal(38,0), FIRST_NAME string, LAST_NAME string, COUNTRY string")
    expected = [(1, 5, None), (2, 1, None), (3, 2, BIG), (4, 3, 500)]
    for report in (top_customers_by_revenue, top_customers_per_country):
        got = sorted((r["rank"], int(r.CUSTOMER_ID), r.revenue) for r in report(customers, orders).collect())
        assert got == expected


LOWEST = -(10 ** 38 - 1)
ORDERS = "ORDER_ID decimal(38,0), CUSTOMER_ID decimal(38,0), ORDER_DATE date, AMOUNT decimal(38,0), STATUS string"
CUSTOMERS = ("CUSTOMER_ID decimal(38,0), FIRST_NAME string, LAST_NAME string, EMAIL string, COUNTRY string, SIGNUP_DATE date, "
             "STATUS string")


def _tables(spark, orders):
    day = datetime.date(2024, 1, 1)
    rows = [(decimal.Decimal(i), decimal.Decimal(c), day, decimal.Decimal(a), "COMPLETED") for i, c, a in orders]
    people = [(decimal.Decimal(c), "F", "L", "e@x.org", "US", day, "ACTIVE") for c in (1, 2)]
    return spark.createDataFrame(people, CUSTOMERS), spark.createDataFrame(rows, ORDERS)


def test_lowest_amounts_and_ids_break_no_report(spark):
    customers, orders = _tables(spark, [(LOWEST, 1, LOWEST), (2, 1, 700), (3, 2, 900)])
    top = [(int(r.CUSTOMER_ID), r.revenue) for r in top_customers_by_revenue(customers, orders).collect()]
    assert top == [(2, 900)]
    assert len(top_customers_per_country(customers, orders).collect()) == 1
    assert len(rfm_segments(customers, orders).collect()) == 2
    bands = {r.band_start: (r.orders, r.revenue) for r in amount_band_histogram(orders).collect()}
    assert bands == {None: (1, LOWEST), 500: (2, 1600)}
    running = customer_running_total(orders).orderBy("CUSTOMER_ID", "ORDER_ID").collect()
    assert [r.running_revenue for r in running] == [LOWEST, LOWEST + 700, 900]
    assert order_gap_days(orders).count() == 3


def test_outliers_by_limits_of_each_customer(spark):
    near = 10 ** 36
    amounts = {1: [10, 11, 12, 13, 19, 20, 3, 4], 2: [near - 4, near - 3, near - 2, near - 1, near + 9, -near],
               3: [-BIG, -BIG, BIG, BIG, LOWEST], 4: [5, 5, 5, 5, 6, 4], 5: [1, 2, 900]}
    orders = spark.createDataFrame(
        [(decimal.Decimal(100 * c + i), decimal.Decimal(c), datetime.date(2024, 1, 1), decimal.Decimal(a), "COMPLETED")
         for c, own in amounts.items() for i, a in enumerate(own)], ORDERS)
    expected = []
    for c, own in amounts.items():
        ranked, n = sorted(own), len(own)
        q1, q3 = ranked[-(-n // 4) - 1], ranked[-(-3 * n // 4) - 1]
        expected += [(c, a, "below" if a < 4 * q1 - 3 * q3 else "above") for a in own
                     if n >= 4 and not 4 * q1 - 3 * q3 <= a <= 4 * q3 - 3 * q1]
    report = order_amount_outliers(orders)
    assert sorted((int(r.CUSTOMER_ID), int(r.AMOUNT), r.direction) for r in report.collect()) == sorted(expected)
    # Orders are compared with limits that were worked out before the join.
    assert "lowest" in report._jdf.queryExecution().optimizedPlan().toString()
