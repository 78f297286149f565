"""Header verdicts, coercion of whole lines and the quarantine, on small made-up landings."""

import io
import contextlib
from datetime import datetime
from decimal import Decimal as D

import pytest

from stratalake import jobs
from stratalake.operators.load import load_raw, loaded_lines, quarantine_bad_rows
from stratalake.operators.validate import validate_feed_headers
from stratalake.session import fresh_dir
from stratalake.sources.landing import Landing, read_landing

BATCH_DDL = ("batch_id bigint, entity string, file_name string, header string, "
             "landed_at timestamp_ntz, declared_rows bigint")
CUST_DDL = ("batch_id bigint, line_no bigint, customer_id string, first_name string, last_name string, "
            "email string, country string, signup_date string, status string")
ORDER_DDL = ("batch_id bigint, line_no bigint, order_id string, customer_id string, order_date string, "
             "amount string, status string")


def _landing(spark):
    t = datetime(2024, 1, 1, 8, 0)
    batches = spark.createDataFrame([
        (1, "customers", "c/1.csv", "CUSTOMER_ID,FIRST_NAME,LAST_NAME,EMAIL,COUNTRY,SIGNUP_DATE,STATUS\r", t, 3),
        (2, "orders", "o/2.csv", "order_id, customer_id ,order_date,amount,status", t, None),
        (3, "orders", "o/3.csv", "STATUS,AMOUNT,ORDER_DATE,CUSTOMER_ID,ORDER_ID,SOURCE_REF\r", t, 2),
        (4, "orders", "o/4.csv", "ORDER_ID,CUSTOMER_ID,ORDER_DATE,STATUS", t, 1),
        (5, "orders", "o/2.csv", "ORDER_ID,CUSTOMER_ID,ORDER_DATE,AMOUNT,STATUS", datetime(2024, 2, 1), 2),
        (7, "orders", "o/6.csv", "ORDER_ID,CUSTOMER_ID,ORDER_DATE,AMOUNT,STATUS", t, 0),
        (6, "orders", "o/6.csv", "ORDER_ID,CUSTOMER_ID,ORDER_DATE,AMOUNT,STATUS", t, 0),
    ], BATCH_DDL)
    customers = spark.createDataFrame([
        (1, 1, " 000123 ", "Ana", "Ávila", "a@x.test", " us", "2024-01-05", "ACTIVE"),
        (1, 2, "124", "", "", "", "", "2023-02-29", "ACTIVE"),
        (1, 2, "124", "", "", "", "", "2023-02-29", "ACTIVE"),
        (1, 3, "x1", "Bo", "B", "b@x.test", "IN", "2024-01-05", "ACTIVE"),
    ], CUST_DDL)
    orders = spark.createDataFrame([
        (2, 1, "10", "123", "2024-01-02", "2345.50", "completed "),
        (2, 2, "11", "", "2024-01-02", "100", "COMPLETED"),
        (2, 3, "12", "123", "2024/01/02", "N/A", "COMPLETED"),
        (3, 1, "13", "999", " 2024-01-03 ", "1e3", "PENDING"),
        (3, 2, "14", "123", "2024-01-03", "1,932", "PENDING"),
        (4, 1, "15", "123", "2024-01-04", None, "PENDING"),
        (5, 1, "10", "123", "2024-01-02", "2346", "COMPLETED"),
    ], ORDER_DDL)
    return Landing(batches, customers, orders)


def test_header_verdicts(spark):
    got = {r.batch_id: r for r in validate_feed_headers(_landing(spark).batches).collect()}
    assert got[1].accepted and got[1].missing_columns == [] and got[1].extra_columns == []
    assert got[2].accepted
    assert got[3].accepted and got[3].extra_columns == ["SOURCE_REF"]
    assert not got[4].accepted and got[4].missing_columns == ["AMOUNT"]
    assert not got[5].first_delivery and not got[5].accepted
    # Same landing time: the smaller batch id is the first delivery.
    assert got[6].first_delivery and not got[7].first_delivery


def test_loaded_rows_and_quarantine(spark):
    landing = _landing(spark)
    customers = sorted(tuple(r) for r in loaded_lines(landing, "customers")
                       .select("CUSTOMER_ID", "COUNTRY").collect())
    assert customers == [(D(123), " us")]
    orders = sorted((r.ORDER_ID, r.CUSTOMER_ID, r.AMOUNT, r.STATUS)
                    for r in loaded_lines(landing, "orders").collect())
    assert orders == [(D(10), D(123), D(2346), "completed "), (D(13), D(999), D(1000), "PENDING")]
    q = sorted((r.entity, r.batch_id, r.line_no, r.reason, r.bad_column, r.raw_value)
               for r in quarantine_bad_rows(landing).collect())
    assert q == [
        ("customers", 1, 2, "bad_date", "SIGNUP_DATE", "2023-02-29"),
        ("customers", 1, 2, "bad_date", "SIGNUP_DATE", "2023-02-29"),
        ("customers", 1, 3, "bad_number", "CUSTOMER_ID", "x1"),
        ("orders", 2, 2, "bad_number", "CUSTOMER_ID", ""),
        ("orders", 2, 3, "bad_number", "ORDER_DATE", "2024/01/02"),
        ("orders", 3, 2, "bad_number", "AMOUNT", "1,932"),
        ("orders", 4, 1, "missing_column", None, None),
    ]


def test_one_load_time_per_load(spark):
    raw = load_raw(_landing(spark), "orders")
    stamps = {r.LOAD_TS for r in raw.collect()}
    assert len(stamps) == 1 and None not in stamps


def _plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.fixture(scope="module")
def many_files(spark):
    """The made-up landing written as many small files, as a large landing zone is stored."""
    landing = _landing(spark)
    root = fresh_dir(spark, "landing-files")
    parts = spark.sparkContext.defaultParallelism * 2
    landing.batches.write.parquet(f"{root}/feed_batches.parquet")
    landing.customer_lines.repartition(parts).write.parquet(f"{root}/customer_feed.parquet")
    landing.order_lines.repartition(parts).write.parquet(f"{root}/order_feed.parquet")
    return root


def test_load_does_not_shuffle_lines(spark, many_files):
    # One split per file, as files of a large landing zone give; small files are otherwise packed.
    keys = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    saved = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        root = many_files
        landing = read_landing(spark, root)
        plan = _plan(load_raw(landing, "orders"))
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    line_side = plan.split("BroadcastExchange")[0]
    assert "Exchange" not in line_side
    assert "BroadcastHashJoin" in plan


def test_no_python_in_any_plan(spark, data_root):
    from stratalake import jobs
    folder = str(data_root / "sf0.001")
    for job in (jobs.upsert_orders, jobs.revenue_by_country, jobs.customer_running_total,
                jobs.rfm_segments, jobs.point_in_time_customer_orders, jobs.feed_value_profile,
                jobs.full_refresh, jobs.shared_email_customers):
        plan = _plan(job(spark, folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_view_scans_are_pruned(spark, data_root):
    from stratalake import jobs
    plan = _plan(jobs.published_view_by_country(spark, str(data_root / "sf0.001")))
    assert "EMAIL" not in plan and "SIGNUP_DATE" not in plan and "STATUS" not in plan


def test_resent_files_compare_content(spark):
    from stratalake.plans.feed_checks import resent_files
    from stratalake.operators.validate import assess_batches
    landing = _landing(spark)
    got = {r.batch_id: (r.first_batch_id, r.line_count, r.same_content)
           for r in resent_files(landing, assess_batches(landing.batches)).collect()}
    # Batch 5 re-delivers o/2.csv with one changed line of three; batch 7 repeats an empty file.
    assert got == {5: (2, 1, False), 7: (6, 0, True)}


def test_merge_of_typed_lines_equals_merge_of_loaded_lines(spark):
    from pyspark.sql import functions as F
    from stratalake.operators.current import upsert_customers, upsert_orders
    from stratalake.operators.load import typed_lines
    from stratalake.operators.validate import assess_batches
    landing = _landing(spark)
    assessed = assess_batches(landing.batches)
    valid = F.col("accepted") & F.col("coerced")
    for entity, upsert in (("orders", upsert_orders), ("customers", upsert_customers)):
        typed = typed_lines(landing.lines(entity), assessed, entity)
        via_typed = sorted(tuple(r) for r in upsert(typed, valid=valid).collect())
        via_loaded = sorted(tuple(r) for r in upsert(loaded_lines(landing, entity, assessed)).collect())
        assert via_typed == via_loaded
    # Order 10's later line (batch 5, a re-delivery) is not accepted and must not win.
    orders = {r.ORDER_ID: r for r in upsert_orders(typed_lines(landing.order_lines, assessed, "orders"),
                                                    valid=valid).collect()}
    assert orders[D(10)].AMOUNT == D(2346) and orders[D(10)].STATUS == "COMPLETED"
    assert set(orders) == {D(10), D(13)}


def test_each_field_is_coerced_once(spark):
    landing = _landing(spark)
    for rows in (loaded_lines(landing, "orders"), quarantine_bad_rows(landing)):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert "RLIKE" in plan
        assert not [line for line in plan.splitlines() if "Filter" in line and "RLIKE" in line]


@pytest.mark.parametrize("job", ["daily_revenue_forecast", "generate_orders"])
def test_lines_are_not_read_again_for_stored_orders(spark, tmp_path, job):
    landing = _landing(spark)
    for name, rows in (("feed_batches", landing.batches), ("customer_feed", landing.customer_lines),
                       ("order_feed", landing.order_lines)):
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    result = getattr(jobs, job)(spark, str(tmp_path))
    assert not [path for path in result.inputFiles() if "order_feed" in path]
