"""Estimates and samples with bounded error, for monitoring very large tables cheaply."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratalake.plans.reports import known_completed_with_country
from stratalake.session import shared_root


def approx_distinct_customers_by_day(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact orders and a HyperLogLog++ estimate of distinct customers per order date."""
    return orders.groupBy("ORDER_DATE").agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("CUSTOMER_ID", rsd).alias("customers_est"))


def approx_amount_quantiles(customers: DataFrame, orders: DataFrame,
                            accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of completed amounts per country from quantile sketches.

    The rank error is at most 1/accuracy of the group's size; sketches merge
    map-side, so a large country costs one sketch per task.
    """
    done = known_completed_with_country(customers, orders)
    q = F.percentile_approx("AMOUNT", [0.5, 0.9, 0.99], accuracy)
    return (done.groupBy("COUNTRY").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select("COUNTRY", "orders", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"),
                    F.col("_q")[2].alias("q99")))


def approx_top_customers(orders: DataFrame, share: float = 0.00375) -> DataFrame:
    """Customers holding more than ``share`` of all orders, with their order counts.

    Counts are combined per task before the shuffle, so a customer with a
    large share of all orders adds one partial count per task.  The reported
    counts are exact, well within the allowed error.
    """
    shared_root(orders.sparkSession)
    per_customer = orders.groupBy("CUSTOMER_ID").agg(F.count(F.lit(1)).alias("orders_est")).checkpoint()
    total = per_customer.agg(F.sum("orders_est")).first()[0] or 0
    return per_customer.where(F.col("orders_est") >= F.lit(share * total))


def sample_orders_by_country(customers: DataFrame, orders: DataFrame, fraction: float = 0.01,
                             seed: int = 42) -> DataFrame:
    """A reproducible stratified Bernoulli sample of completed orders per country.

    Each order is kept when a hash of (seed, ORDER_ID) falls below the
    fraction, so the sample does not depend on partitioning or task order.
    """
    done = known_completed_with_country(customers, orders)
    buckets = 1 << 30
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("ORDER_ID").cast("string")), F.lit(buckets))
    return (done.where(draw < F.lit(int(fraction * buckets)))
            .select("ORDER_ID", "CUSTOMER_ID", "COUNTRY", "ORDER_DATE", "AMOUNT"))



def daily_customer_sketches(orders: DataFrame, log_size: int = 14) -> DataFrame:
    """One small summary per ORDER_DATE: its orders, and a theta sketch of the customers who placed them.

    Sketches of any days can be united and intersected later.  A sketch of 2**14 entries has a standard error
    below 1% and takes at most 128 kB; with fewer customers it is exact.
    """
    return orders.groupBy("ORDER_DATE").agg(F.count(F.lit(1)).alias("orders"), F.theta_sketch_agg(
        F.col("CUSTOMER_ID").cast("string"), log_size).alias("customers"))


def distinct_customers_any_range(daily: DataFrame, first: date = date(2023, 1, 1), last: date = date(2024, 12, 1),
                                 log_size: int = 14) -> DataFrame:
    """Orders and distinct customers of every range of months, and customers of both its first and its last month.

    ``daily`` holds the stored daily summaries; orders are not read again.
    """
    months = daily.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))).alias("month"))
    known = (daily.groupBy(F.trunc("ORDER_DATE", "month").alias("month"))
             .agg(F.sum("orders").alias("orders"), F.theta_union_agg("customers", log_size).alias("customers")))
    # One row for each month, and for each pair of months.
    known = months.join(known, "month", "left").checkpoint()
    ranges = known.select(F.col("month").alias("from_month"), F.explode(F.sequence("month", F.lit(last), F.expr("interval 1 month"))).alias("to_month"))
    within = ranges.select("*", F.explode(F.sequence("from_month", "to_month", F.expr("interval 1 month"))).alias("month")).join(known, "month")
    sums = within.groupBy("from_month", "to_month").agg(
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"), F.theta_union_agg("customers", log_size).alias("any"),
        *[F.max(F.when(F.col("month") == F.col(edge), F.col("customers"))).alias(edge[:-6]) for edge in ("from_month", "to_month")])
    both = F.theta_sketch_estimate(F.theta_intersection("from", "to"))
    return sums.select("from_month", "to_month", "orders", *[F.coalesce(estimate, F.lit(0)).cast("bigint").alias(name) for estimate, name in (
        (F.when(F.col("orders") > 0, F.theta_sketch_estimate("any")), "customers_est"), (both, "both_est"))])
