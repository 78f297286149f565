"""Merges, purges and repairs of stored tables hold when they run again and when the same files are loaded again."""

from datetime import date, datetime

import pytest

from stratalake.operators.load import loaded_lines, quarantine_bad_rows
from stratalake.operators.validate import batch_verdicts
from stratalake.plans import refresh, withdrawal
from stratalake.plans.current_tables import merge_into_current
from stratalake.session import fresh_dir
from stratalake.sources.catalog import Warehouse
from stratalake.sources.landing import Landing

LANDED = datetime(2023, 3, 1)


@pytest.fixture
def landing(spark):
    """Two files made up for these tests: three customer lines and four order lines."""
    batches = [(1, "customers", "c.csv", "CUSTOMER_ID,FIRST_NAME,LAST_NAME,EMAIL,COUNTRY,SIGNUP_DATE,STATUS", LANDED, 3),
               (2, "orders", "o.csv", "ORDER_ID,CUSTOMER_ID,ORDER_DATE,AMOUNT,STATUS", LANDED, 4)]
    customers = [(1, 1, "10", "Ann", "Lee", "ann@x.org", "US", "2023-01-01", "ACTIVE"),
                 (1, 2, "11", "ANN", "Lee ", "Ann@x.org", "us", "2023-02-01", "ACTIVE"),
                 (1, 3, "12", "Bo", "Ek", "bo@x.org", "UK", "2023-01-05", "INACTIVE")]
    orders = [(2, 1, "1", "11", "2023-02-02", "500", "COMPLETED"), (2, 2, "2", "10", "2023/02/03", "1,932", "PENDING"),
              (2, 3, "3", "10", "2023-02-03", "9,32", "PENDING"), (2, 4, "4", "12", "2023-02-04", "100", "COMPLETED")]
    return Landing(
        spark.createDataFrame(batches, "batch_id long, entity string, file_name string, header string, landed_at timestamp_ntz, declared_rows long"),
        spark.createDataFrame(customers, "batch_id long, line_no long, customer_id string, first_name string, last_name string, "
                                         "email string, country string, signup_date string, status string"),
        spark.createDataFrame(orders, "batch_id long, line_no long, order_id string, customer_id string, order_date string, "
                                      "amount string, status string"))


@pytest.fixture
def warehouse(spark):
    root = fresh_dir(spark, "warehouse")
    tag = root.rsplit("-", 1)[-1]
    return Warehouse(root, f"raw_{tag}", f"curated_{tag}", f"publish_{tag}")


def _load_current(spark, warehouse, landing):
    for entity in ("customers", "orders"):
        merge_into_current(spark, warehouse, entity, loaded_lines(landing, entity))


def test_withdrawn_files_stay_away(spark, warehouse, landing):
    # A second made-up file changes order 1, repeats order 4 and brings order 5.
    header = "ORDER_ID,CUSTOMER_ID,ORDER_DATE,AMOUNT,STATUS"
    batches = spark.createDataFrame([(3, "orders", "late.csv", header, datetime(2023, 4, 1), 3)], landing.batches.schema)
    lines = spark.createDataFrame([(3, 1, "1", "11", "2023-02-02", "700", "REFUNDED"), (3, 2, "4", "12", "2023-02-04", "100", "COMPLETED"),
                                   (3, 3, "5", "12", "2023-03-30", "50", "PENDING")], landing.order_lines.schema)
    landing = Landing(landing.batches.union(batches), landing.customer_lines, landing.order_lines.union(lines))
    verdicts = batch_verdicts(landing.batches)
    refresh.full_refresh(spark, landing, warehouse)
    _load_current(spark, warehouse, landing)
    files = withdrawal.order_files_landed(verdicts, date(2023, 4, 1), date(2023, 4, 1))
    for expected in ({("restored", 1, 500), ("removed", 5, 50)}, set()):
        changes = withdrawal.withdraw_order_files(spark, warehouse, landing, verdicts, files)
        assert {(r.change, int(r.ORDER_ID), int(r.AMOUNT)) for r in changes.collect()} == expected
        for _ in range(2):
            for table in (warehouse.orders_raw, warehouse.orders, warehouse.current_orders, warehouse.customer_orders):
                rows = spark.table(table).where("ORDER_ID is not null").collect()
                assert sorted((int(r.ORDER_ID), int(r.AMOUNT)) for r in rows) == [(1, 500), (4, 100)], table
            refresh.full_refresh(spark, landing, warehouse)
            _load_current(spark, warehouse, landing)
