from collections import Counter
from datetime import date
from decimal import Decimal as D

from stratalake.plans.reports import customer_orders
from stratalake.schemas import CUSTOMER_SCHEMA, ORDER_SCHEMA


def test_left_join_rules(spark):
    # Small made-up customers and orders covering unmatched, duplicate and NULL keys.
    customers = spark.createDataFrame([
        (D(1), "Ari", "Ash", "a@example.com", "US", date(2024, 1, 1), "ACTIVE"),
        (D(2), "Bo", "Birch", "b@example.com", "IN", date(2024, 1, 2), "ACTIVE"),
        (D(3), "Cy", "Cedar", "c@example.com", "UK", date(2024, 1, 3), "INACTIVE"),
        (D(3), "Cy", "Cedar", "c@example.com", "UK", date(2024, 1, 3), "INACTIVE"),
        (None, "Dee", "Dale", "d@example.com", "US", date(2024, 1, 4), "ACTIVE"),
    ], CUSTOMER_SCHEMA)
    orders = spark.createDataFrame([
        (D(10), D(1), date(2024, 2, 1), D(100), "COMPLETED"),
        (D(11), D(1), date(2024, 2, 29), D(5000), "CANCELLED"),
        (D(12), D(3), date(2024, 3, 1), None, "COMPLETED"),
        (D(13), D(99), date(2024, 3, 2), D(700), "COMPLETED"),
        (D(14), None, date(2024, 3, 3), D(800), "COMPLETED"),
    ], ORDER_SCHEMA)
    got = Counter(tuple(r) for r in customer_orders(customers, orders).collect())
    expected = Counter([
        (D(1), "Ari", "Ash", "US", D(10), date(2024, 2, 1), D(100)),
        (D(1), "Ari", "Ash", "US", D(11), date(2024, 2, 29), D(5000)),
        (D(2), "Bo", "Birch", "IN", None, None, None),
        (D(3), "Cy", "Cedar", "UK", D(12), date(2024, 3, 1), None),
        (D(3), "Cy", "Cedar", "UK", D(12), date(2024, 3, 1), None),
        (None, "Dee", "Dale", "US", None, None, None),
    ])
    assert got == expected
