"""Table lifecycle: reruns, stored copies, live views and failed refreshes."""

import uuid

import pytest
from pyspark.sql import functions as F

from stratalake.operators.load import loaded_lines
from stratalake.plans import refresh
from stratalake.plans.current_tables import merge_into_current
from stratalake.session import fresh_dir
from stratalake.sources import catalog
from stratalake.sources.catalog import Warehouse, publish_view, read_view, replace_table
from stratalake.sources.landing import Landing, read_landing


def _wh(spark):
    tag = uuid.uuid4().hex[:8]
    return Warehouse(fresh_dir(spark, "wh-test"), f"raw_{tag}", f"cur_{tag}", f"pub_{tag}")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_refresh_twice_gives_same_view_and_no_growth(spark, data_root):
    landing = read_landing(spark, str(data_root / "sf0.001"))
    wh = _wh(spark)
    first = _rows(refresh.full_refresh(spark, landing, wh))
    raw_count = spark.table(wh.orders_raw).count()
    second = _rows(refresh.full_refresh(spark, landing, wh))
    assert first == second
    assert spark.table(wh.orders_raw).count() == raw_count


def test_failed_refresh_keeps_previous_view(spark, data_root):
    landing = read_landing(spark, str(data_root / "sf0.001"))
    wh = _wh(spark)
    before = _rows(refresh.full_refresh(spark, landing, wh))
    broken_lines = landing.order_lines.withColumn(
        "amount", F.when(F.col("line_no") == 1, F.raise_error(F.lit("simulated failure"))).otherwise(F.col("amount")))
    broken = Landing(landing.batches, landing.customer_lines, broken_lines)
    with pytest.raises(Exception):
        refresh.full_refresh(spark, broken, wh)
    assert _rows(read_view(spark, wh)) == before


def test_curated_copy_and_live_view(spark, data_root):
    landing = read_landing(spark, str(data_root / "sf0.001"))
    wh = _wh(spark)
    refresh.full_refresh(spark, landing, wh)
    curated = spark.table(wh.orders).count()
    # Changing raw after curation leaves the stored copy as it was.
    replace_table(spark, wh, wh.orders_raw, spark.table(wh.orders_raw).limit(3))
    assert spark.table(wh.orders).count() == curated
    # Replacing curated orders shows in the view without redefining it.
    view_before = read_view(spark, wh).count()
    replace_table(spark, wh, wh.orders, spark.table(wh.orders).limit(0))
    assert read_view(spark, wh).where(F.col("ORDER_ID").isNotNull()).count() == 0
    assert read_view(spark, wh).count() <= view_before
    publish_view(spark, wh)


def test_merge_file_by_file_equals_all_at_once(spark, data_root):
    landing = read_landing(spark, str(data_root / "sf0.001"))
    lines = loaded_lines(landing, "orders").cache()
    batches = [r.batch_id for r in lines.select("batch_id", "landed_at").distinct()
               .orderBy("landed_at", "batch_id").collect()]
    at_once = _rows(merge_into_current(spark, _wh(spark), "orders", lines))
    wh = _wh(spark)
    for b in batches:
        merge_into_current(spark, wh, "orders", lines.where(F.col("batch_id") == b))
    again = _rows(merge_into_current(spark, wh, "orders", lines.where(F.col("batch_id") == batches[0])))
    assert again == at_once


def test_incremental_loads_survive_a_stop(spark, data_root):
    landing = read_landing(spark, str(data_root / "sf0.001"))
    store = refresh.IncrementalOrderStore(fresh_dir(spark, "incr-test"))
    span = landing.batches.agg(F.min("landed_at").alias("lo"), F.max("landed_at").alias("hi")).first()
    mid = span.lo + (span.hi - span.lo) / 2
    store.run(spark, landing, landed_until=mid)
    store.run(spark, landing, stop_before_commit=True)
    store.run(spark, landing)
    store.run(spark, landing)
    got = sorted(tuple(r) for r in store.table(spark).drop("LOAD_TS").collect())
    expected = sorted(tuple(r) for r in loaded_lines(landing, "orders")
                      .select("ORDER_ID", "CUSTOMER_ID", "ORDER_DATE", "AMOUNT", "STATUS").collect())
    assert got == expected


def test_refresh_that_fails_between_catalog_steps_changes_nothing(spark, data_root, monkeypatch):
    landing = read_landing(spark, str(data_root / "sf0.001"))
    wh = _wh(spark)
    before = _rows(refresh.full_refresh(spark, landing, wh))
    smaller = Landing(landing.batches, landing.customer_lines.limit(40), landing.order_lines.limit(50))
    step = catalog.point_table
    for failing in (2, 5, 6, 7):
        calls = []

        def point(*args, failing=failing, calls=calls):
            calls.append(args)
            if len(calls) == failing:
                raise RuntimeError("catalog unreachable")
            step(*args)

        def publish(*args, failing=failing):
            raise RuntimeError("catalog unreachable")

        monkeypatch.setattr(catalog, "point_table", point)
        if failing == 7:
            monkeypatch.setattr(refresh, "publish_view", publish)
        with pytest.raises(RuntimeError):
            refresh.full_refresh(spark, smaller, wh)
        assert _rows(read_view(spark, wh)) == before
