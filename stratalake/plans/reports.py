"""Reports over the current customer and order tables.

Inputs are the current tables: ``customers`` (one row per CUSTOMER_ID, with
COUNTRY and STATUS normalised) and ``orders`` (one row per ORDER_ID, STATUS
normalised).  Per-customer figures are aggregated from orders before they
meet the customer table, so a hot customer (the guest checkout account) is
combined on the map side and every join afterwards is one row per customer
on each side.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratalake.functions.coerce import email_domain, month_start
from stratalake.operators.ranking import count_below
from stratalake.operators.sequence import id_range, running_totals, with_previous
from stratalake.schemas import NUMBER_SQL
from stratalake.session import shared_root

COMPLETED = "COMPLETED"


def _zero():
    return F.lit(0).cast(NUMBER_SQL)


def merge_sums(c) -> F.Column:
    """Sum partial sums; NULL when any part overflowed (is NULL) or the total overflows."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.count_if(col.isNull()) == 0, F.try_sum(col))


def completed(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("STATUS") == COMPLETED)


def order_stats(orders: DataFrame) -> DataFrame:
    """One row per CUSTOMER_ID appearing in orders: counts, completed revenue and dates."""
    is_done = F.col("STATUS") == COMPLETED
    return orders.groupBy("CUSTOMER_ID").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count(F.when(is_done, 1)).alias("completed_orders"),
        F.try_sum(F.when(is_done, F.col("AMOUNT"))).alias("completed_revenue"),
        F.min("ORDER_DATE").alias("first_order_date"),
        F.max("ORDER_DATE").alias("last_order_date"),
        F.min(F.when(is_done, F.col("ORDER_DATE"))).alias("first_completed_date"),
        F.max(F.when(is_done, F.col("ORDER_DATE"))).alias("last_completed_date"),
    )


def known_completed_with_country(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Completed orders of current customers with the customer's COUNTRY."""
    return completed(orders).join(customers.select("CUSTOMER_ID", "COUNTRY"), "CUSTOMER_ID")


def customer_country_stats(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Current customers with their order figures (customers without orders get none)."""
    return customers.join(order_stats(orders), "CUSTOMER_ID", "left")


# ----------------------------------------------------------------------- joins

def customer_orders(customers: DataFrame, orders: DataFrame, status: bool = False) -> DataFrame:
    """Every customer with each of its orders; customers without orders once, with NULLs.

    This is customers LEFT JOIN orders on CUSTOMER_ID, written as an inner
    join plus the customers that have no order.  In a left join the hot
    customer's orders sit on the side that adaptive execution cannot split;
    in the inner join it can split them across tasks, and the customers
    without orders come from an anti-join against distinct customer ids,
    which are combined map-side.  Duplicate customer rows and NULL keys
    behave as in the left join.
    """
    c_cols = ["CUSTOMER_ID", "FIRST_NAME", "LAST_NAME", "COUNTRY"]
    o_cols = ["ORDER_ID", "ORDER_DATE", "AMOUNT"] + (["STATUS"] if status else [])
    c = customers.select(*c_cols).alias("c")
    o = orders.select("CUSTOMER_ID", *o_cols).alias("o")
    matched = c.join(o, F.col("c.CUSTOMER_ID") == F.col("o.CUSTOMER_ID"), "inner").select(
        *[F.col(f"c.{x}").alias(x) for x in c_cols], *[F.col(f"o.{x}").alias(x) for x in o_cols])
    buyers = orders.select("CUSTOMER_ID").distinct()
    o_types = dict(orders.dtypes)
    unmatched = customers.select(*c_cols).join(buyers, "CUSTOMER_ID", "left_anti").select(
        *c_cols, *[F.lit(None).cast(o_types[x]).alias(x) for x in o_cols])
    return matched.unionByName(unmatched)


def current_customer_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    return customer_orders(customers, orders, status=True)


def orphan_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Current orders whose CUSTOMER_ID matches no current customer (numeric equality)."""
    return orders.join(customers.select("CUSTOMER_ID"), "CUSTOMER_ID", "left_anti").select(
        "ORDER_ID", "CUSTOMER_ID", "ORDER_DATE", "AMOUNT", "STATUS")


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Current customers with no current order of any status."""
    buyers = orders.select("CUSTOMER_ID").distinct()
    return customers.join(buyers, "CUSTOMER_ID", "left_anti").select(
        "CUSTOMER_ID", "FIRST_NAME", "LAST_NAME", "COUNTRY", "SIGNUP_DATE", "STATUS")


def referential_integrity_summary(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row: orders with and without a current customer, customers with and without orders."""
    per_customer = orders.groupBy("CUSTOMER_ID").agg(F.count(F.lit(1)).alias("n"))
    keys = customers.select("CUSTOMER_ID").withColumn("is_customer", F.lit(True))
    met = per_customer.join(keys, "CUSTOMER_ID", "full")
    known = F.col("is_customer").isNotNull()
    has_orders = F.col("n").isNotNull()
    return met.agg(
        F.coalesce(F.try_sum("n"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.try_sum(F.when(known, F.col("n"))), F.lit(0)).cast("bigint").alias("orders_with_customer"),
        F.coalesce(F.try_sum(F.when(~known, F.col("n"))), F.lit(0)).cast("bigint").alias("orphan_orders"),
        F.count(F.when(known, 1)).alias("customers"),
        F.count(F.when(known & has_orders, 1)).alias("customers_with_orders"),
        F.count(F.when(known & ~has_orders, 1)).alias("customers_without_orders"),
    )


# ----------------------------------------------------------------------- order reports

def daily_revenue(orders: DataFrame) -> DataFrame:
    """Completed orders and revenue per ORDER_DATE, unknown customers included."""
    return (completed(orders).groupBy("ORDER_DATE")
            .agg(F.count(F.lit(1)).alias("orders"), F.try_sum("AMOUNT").alias("revenue")))


def cancellation_rate_by_month(orders: DataFrame) -> DataFrame:
    """Orders, cancelled, refunded and their share per order month."""
    return (orders.groupBy(month_start("ORDER_DATE").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count(F.when(F.col("STATUS") == "CANCELLED", 1)).alias("cancelled"),
                 F.count(F.when(F.col("STATUS") == "REFUNDED", 1)).alias("refunded"))
            .withColumn("lost_rate", (F.col("cancelled") + F.col("refunded")) / F.col("orders")))


def amount_range_violations(orders: DataFrame, low: int = 100, high: int = 5000) -> DataFrame:
    """Current orders with an amount below ``low`` or above ``high``, labelled by side."""
    amount = F.col("AMOUNT")
    problem = F.when(amount < low, "below_range").when(amount > high, "above_range")
    return (orders.withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select("ORDER_ID", "CUSTOMER_ID", "ORDER_DATE", "AMOUNT", "STATUS", "problem"))


def amount_band_histogram(orders: DataFrame, width: int = 500) -> DataFrame:
    """Completed orders and revenue per amount band of ``width`` (band start = floor to a multiple).

    A band that starts below the 38-digit range has a NULL start.
    """
    band = F.try_subtract("AMOUNT", F.pmod(F.col("AMOUNT"), F.lit(width)).cast(NUMBER_SQL)).try_cast(NUMBER_SQL)
    return (completed(orders).groupBy(band.alias("band_start"))
            .agg(F.count(F.lit(1)).alias("orders"), F.try_sum("AMOUNT").alias("revenue")))


def rolling_7day_revenue(orders: DataFrame) -> DataFrame:
    """Daily completed revenue over every calendar day in range, with a trailing 7-day sum.

    The day table has one row per calendar day between the first and last
    order date, so its size is bounded by the date span, not by order volume.
    """
    daily = daily_revenue(orders).select(F.col("ORDER_DATE").alias("day"), "revenue")
    span = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    filled = days.join(daily, "day", "left").withColumn("revenue", F.coalesce("revenue", _zero()))
    week = Window.orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return filled.withColumn("revenue_7d", F.try_sum("revenue").over(week).cast(NUMBER_SQL)).select(
        "day", F.col("revenue").cast(NUMBER_SQL).alias("revenue"), "revenue_7d")


def customer_running_total(orders: DataFrame) -> DataFrame:
    """Cumulative completed revenue per customer in (ORDER_DATE, ORDER_ID) order."""
    done = completed(orders).withColumn("_ids", id_range("ORDER_ID"))
    out = running_totals(done, ["CUSTOMER_ID"], ["ORDER_DATE", "_ids"], ["ORDER_ID"],
                         {"order_seq": F.lit(1).cast("bigint"), "running_revenue": F.col("AMOUNT")})
    return out.select("CUSTOMER_ID", "ORDER_ID", "ORDER_DATE", "AMOUNT",
                      F.col("order_seq").cast("bigint").alias("order_seq"),
                      F.col("running_revenue").cast(NUMBER_SQL).alias("running_revenue"))


def order_gap_days(orders: DataFrame) -> DataFrame:
    """Days since the same customer's previous completed order."""
    done = completed(orders).withColumn("_ids", id_range("ORDER_ID"))
    out = with_previous(done, ["CUSTOMER_ID"], ["ORDER_DATE", "_ids"], ["ORDER_ID"],
                        ["ORDER_ID", "ORDER_DATE"])
    return out.select("ORDER_ID", "CUSTOMER_ID", "ORDER_DATE",
                      F.col("_prev.ORDER_ID").alias("prev_order_id"),
                      F.datediff("ORDER_DATE", F.col("_prev.ORDER_DATE")).alias("gap_days"))


def purchase_episodes(orders: DataFrame, quiet_days: int = 30) -> DataFrame:
    """Buying episodes: completed orders split where more than ``quiet_days`` pass without one.

    Orders are first reduced to one row per customer and day, so a customer's
    window holds at most one row per calendar day however many orders it has.
    """
    days = (completed(orders).groupBy("CUSTOMER_ID", "ORDER_DATE")
            .agg(F.count(F.lit(1)).alias("n"), F.try_sum("AMOUNT").alias("amount")))
    w = Window.partitionBy("CUSTOMER_ID").orderBy("ORDER_DATE")
    gap = F.datediff("ORDER_DATE", F.lag("ORDER_DATE").over(w))
    starts = days.withColumn("_start", F.when(gap.isNull() | (gap > quiet_days), 1).otherwise(0))
    numbered = starts.withColumn(
        "episode_no", F.try_sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    return (numbered.groupBy("CUSTOMER_ID", "episode_no")
            .agg(F.min("ORDER_DATE").alias("start_date"), F.max("ORDER_DATE").alias("end_date"),
                 F.try_sum("n").alias("orders"), merge_sums("amount").cast(NUMBER_SQL).alias("revenue")))


# ----------------------------------------------------------------------- customer reports

def country_status_mix(customers: DataFrame) -> DataFrame:
    """Current customers per normalised (COUNTRY, STATUS)."""
    return customers.groupBy("COUNTRY", "STATUS").agg(F.count(F.lit(1)).alias("customers"))


def customer_order_summary(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per current customer: order and completed counts, completed revenue, first and last order date."""
    s = customer_country_stats(customers, orders)
    return s.select(
        "CUSTOMER_ID", "COUNTRY",
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce("completed_orders", F.lit(0)).cast("bigint").alias("completed_orders"),
        F.when(F.coalesce("completed_orders", F.lit(0)) == 0, _zero())
         .otherwise(F.col("completed_revenue")).cast(NUMBER_SQL).alias("revenue"),
        "first_order_date", "last_order_date")


def revenue_by_country(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Completed orders, buying customers, revenue and average amount per customer country."""
    per_customer = (completed(orders).groupBy("CUSTOMER_ID")
                    .agg(F.count(F.lit(1)).alias("n"), F.try_sum("AMOUNT").alias("amount")))
    joined = per_customer.join(customers.select("CUSTOMER_ID", "COUNTRY"), "CUSTOMER_ID")
    return (joined.groupBy("COUNTRY")
            .agg(F.try_sum("n").cast("bigint").alias("orders"),
                 F.count(F.lit(1)).alias("customers"),
                 merge_sums("amount").cast(NUMBER_SQL).alias("revenue"))
            .withColumn("avg_amount", F.col("revenue").cast("double") / F.col("orders")))


def repeat_purchase_rate(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per country: buyers, buyers with two or more completed orders, and their share."""
    per_customer = completed(orders).groupBy("CUSTOMER_ID").agg(F.count(F.lit(1)).alias("n"))
    joined = per_customer.join(customers.select("CUSTOMER_ID", "COUNTRY"), "CUSTOMER_ID")
    return (joined.groupBy("COUNTRY")
            .agg(F.count(F.lit(1)).alias("buyers"),
                 F.count(F.when(F.col("n") >= 2, 1)).alias("repeat_buyers"))
            .withColumn("repeat_rate", F.col("repeat_buyers") / F.col("buyers")))


def first_order_latency(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Days from signup to the first completed order, per buying customer (negative if earlier)."""
    first = completed(orders).groupBy("CUSTOMER_ID").agg(F.min("ORDER_DATE").alias("first_order_date"))
    return (customers.join(first, "CUSTOMER_ID")
            .select("CUSTOMER_ID", "SIGNUP_DATE", "first_order_date",
                    F.datediff("first_order_date", "SIGNUP_DATE").alias("latency_days")))


def signup_cohorts(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers, buyers and completed revenue per signup month."""
    per_customer = (completed(orders).groupBy("CUSTOMER_ID")
                    .agg(F.count(F.lit(1)).alias("n"), F.try_sum("AMOUNT").alias("amount")))
    joined = customers.join(per_customer, "CUSTOMER_ID", "left")
    return (joined.groupBy(month_start("SIGNUP_DATE").alias("signup_month"))
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count("n").alias("buyers"),
                 F.when(F.count("n") == 0, _zero())
                 .otherwise(merge_sums(F.when(F.col("n").isNotNull(), F.col("amount"))
                                       .otherwise(_zero()))).cast(NUMBER_SQL).alias("revenue")))


def email_domain_summary(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers, buyers and completed revenue per mailbox domain (case-insensitive)."""
    per_customer = (completed(orders).groupBy("CUSTOMER_ID")
                    .agg(F.count(F.lit(1)).alias("n"), F.try_sum("AMOUNT").alias("amount")))
    joined = customers.withColumn("domain", email_domain("EMAIL")).join(per_customer, "CUSTOMER_ID", "left")
    return (joined.groupBy("domain")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count("n").alias("buyers"),
                 F.when(F.count("n") == 0, _zero())
                 .otherwise(merge_sums(F.when(F.col("n").isNotNull(), F.col("amount"))
                                       .otherwise(_zero()))).cast(NUMBER_SQL).alias("revenue")))


def monthly_revenue_rollup(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue per (country, month) with country subtotals and a grand total."""
    base = (known_completed_with_country(customers, orders)
            .groupBy("COUNTRY", month_start("ORDER_DATE").alias("month"))
            .agg(F.count(F.lit(1)).alias("n"), F.try_sum("AMOUNT").alias("amount")))
    rolled = (base.rollup("COUNTRY", "month")
              .agg(F.try_sum("n").cast("bigint").alias("orders"),
                   merge_sums("amount").cast(NUMBER_SQL).alias("revenue"),
                   F.grouping_id().alias("_g")))
    level = F.when(F.col("_g") == 0, "month").when(F.col("_g") == 1, "country").otherwise("all")
    return rolled.select(level.alias("level"), "COUNTRY", "month", "orders", "revenue")


def revenue_cube(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Order counts and amounts for every (country, status) with all subtotals."""
    base = (orders.join(customers.select("CUSTOMER_ID", "COUNTRY"), "CUSTOMER_ID")
            .groupBy("COUNTRY", "STATUS")
            .agg(F.count(F.lit(1)).alias("n"), F.try_sum("AMOUNT").alias("amount_part")))
    cubed = (base.cube("COUNTRY", "STATUS")
             .agg(F.try_sum("n").cast("bigint").alias("orders"),
                  merge_sums("amount_part").cast(NUMBER_SQL).alias("amount"),
                  F.grouping("COUNTRY").alias("_gc"), F.grouping("STATUS").alias("_gs")))
    return cubed.select("COUNTRY", "STATUS", (F.col("_gc") == 1).alias("all_countries"),
                        (F.col("_gs") == 1).alias("all_statuses"), "orders", "amount")


HALF = 10 ** 18


def exact_revenue(completed_orders: DataFrame, *more: Column) -> DataFrame:
    """Completed revenue per CUSTOMER_ID: ``revenue``, NULL beyond 38 digits, and ``exact``, which never overflows.

    ``exact`` holds the total in two parts (units of 10**18, and the rest from 0 up), so it sorts like the total.
    The aggregates ``more`` are grouped along with it, under their own names, in a struct ``more``.
    """
    half = F.lit(HALF).cast("decimal(19,0)")
    # The remainder has the amount's sign, so taking it away never leaves the 38-digit range.
    low = (F.col("AMOUNT") % half).cast("decimal(19,0)")
    high = F.floor((F.col("AMOUNT") - low) / half).cast("decimal(22,0)")
    sums = completed_orders.groupBy("CUSTOMER_ID").agg(
        F.try_sum("AMOUNT").alias("revenue"), F.sum(high).alias("_high"), F.sum(low).alias("_low"),
        *([F.struct(*more).alias("more")] if more else []))
    rest = F.pmod("_low", half)
    carried = F.floor((F.col("_low") - rest) / half)
    return sums.select("CUSTOMER_ID", "revenue", F.struct(
        (F.col("_high") + carried).cast("decimal(38,0)").alias("high"), rest.cast("decimal(19,0)").alias("low")).alias("exact"),
        *(["more"] if more else []))


def _positive(exact: str) -> Column:
    return (F.col(f"{exact}.high") > 0) | ((F.col(f"{exact}.high") == 0) & (F.col(f"{exact}.low") > 0))


def top_customers_by_revenue(customers: DataFrame, orders: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` customers by completed revenue (ties: smaller id first).

    Totals beyond 38 digits rank by their exact value and show a NULL revenue.
    ``orderBy(...).limit`` keeps only ``top`` rows per task before merging.
    """
    per_customer = exact_revenue(completed(orders)).where(_positive("exact"))
    ranked = (customers.join(per_customer, "CUSTOMER_ID")
              .orderBy(F.col("exact").desc(), F.col("CUSTOMER_ID").asc()).limit(top))
    w = Window.orderBy(F.col("exact").desc(), F.col("CUSTOMER_ID").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "CUSTOMER_ID",
                         "FIRST_NAME", "LAST_NAME", "COUNTRY",
                         F.col("revenue").cast(NUMBER_SQL).alias("revenue"))


def top_customers_per_country(customers: DataFrame, orders: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` customers by completed revenue within each country.

    The rank filter lets Spark cut each group to ``top`` rows before the
    shuffle, so a country holding most customers does not flood one task.
    """
    per_customer = exact_revenue(completed(orders)).where(_positive("exact"))
    joined = customers.select("CUSTOMER_ID", "COUNTRY").join(per_customer, "CUSTOMER_ID")
    w = Window.partitionBy("COUNTRY").orderBy(F.col("exact").desc(), F.col("CUSTOMER_ID").asc())
    return (joined.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("COUNTRY", F.col("rank").cast("int").alias("rank"), "CUSTOMER_ID",
                    F.col("revenue").cast(NUMBER_SQL).alias("revenue")))


def amount_percentiles_by_country(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of completed amounts per country.

    Orders are first counted per (country, amount); the cumulative count then
    runs over distinct amounts, so its size follows the number of distinct
    amounts per country rather than the number of orders.
    """
    counts = (known_completed_with_country(customers, orders)
              .groupBy("COUNTRY", "AMOUNT").agg(F.count(F.lit(1)).alias("k")))
    w = Window.partitionBy("COUNTRY").orderBy("AMOUNT").rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy("COUNTRY")
    cum = counts.withColumn("cum", F.try_sum("k").over(w)).withColumn("n", F.try_sum("k").over(total))
    return (cum.groupBy("COUNTRY").agg(
        F.first("n").alias("orders"),
        F.min("AMOUNT").alias("min_amount"),
        F.min(F.when(F.col("cum") * 10 >= F.col("n") * 5, F.col("AMOUNT"))).alias("p50"),
        F.min(F.when(F.col("cum") * 10 >= F.col("n") * 9, F.col("AMOUNT"))).alias("p90"),
        F.max("AMOUNT").alias("max_amount"))
        .select("COUNTRY", F.col("orders").cast("bigint").alias("orders"), "min_amount", "p50",
                "p90", "max_amount"))


def _sum_is_positive(*terms: tuple[int, str]) -> Column:
    """Whether a sum of columns times small factors is above 0, exact where the sum has more than 38 digits."""
    half = F.lit(HALF).cast("decimal(19,0)")

    def add(parts: list[Column]) -> Column:
        return sum(parts[1:], parts[0]).cast("decimal(30,0)")

    low = add([F.lit(k) * (F.col(c) % half).cast("decimal(19,0)") for k, c in terms])
    high = add([F.lit(k) * ((F.col(c) - F.col(c) % half) / half).cast("decimal(22,0)") for k, c in terms])
    carried = F.floor(low / half).cast("decimal(22,0)")
    return (high + carried > 0) | ((high + carried == 0) & (low - carried * half > 0))


def order_amount_outliers(orders: DataFrame) -> DataFrame:
    """Orders more than three quartile ranges outside the middle half of their customer's amounts.

    Quartiles come from the counts of a customer's distinct amounts, so a
    customer with very many orders is combined before the shuffle.  Customers
    with fewer than four orders have no usual range.
    """
    counts = orders.groupBy("CUSTOMER_ID", "AMOUNT").agg(F.count(F.lit(1)).alias("k"))
    customer = Window.partitionBy("CUSTOMER_ID")
    up_to = customer.orderBy("AMOUNT").rowsBetween(Window.unboundedPreceding, 0)
    placed = counts.withColumn("at_most", F.sum("k").over(up_to)).withColumn("n", F.sum("k").over(customer))
    quartiles = placed.where("n >= 4").groupBy("CUSTOMER_ID").agg(
        F.min(F.when(F.col("at_most") * 4 >= F.col("n"), F.col("AMOUNT"))).alias("q1"),
        F.min(F.when(F.col("at_most") * 4 >= F.col("n") * 3, F.col("AMOUNT"))).alias("q3"))
    # Limits are worked out once for each customer; only those that may pass 38 digits are compared in parts, order by order.
    q1, q3 = F.col("q1").try_cast("decimal(36,0)"), F.col("q3").try_cast("decimal(36,0)")
    quartiles = quartiles.select("*", (q1 * 4 - q3 * 3).alias("lowest"), (q3 * 4 - q1 * 3).alias("highest"))
    below = F.when(F.col("lowest").isNotNull(), F.col("AMOUNT") < F.col("lowest")).otherwise(
        _sum_is_positive((4, "q1"), (-3, "q3"), (-1, "AMOUNT")))
    above = F.when(F.col("highest").isNotNull(), F.col("AMOUNT") > F.col("highest")).otherwise(
        _sum_is_positive((1, "AMOUNT"), (-4, "q3"), (3, "q1")))
    return (orders.join(quartiles, "CUSTOMER_ID")
            .withColumn("direction", F.when(below, "below").when(above, "above")).where("direction is not null")
            .select("ORDER_ID", "CUSTOMER_ID", "ORDER_DATE", "AMOUNT", "STATUS", "q1", "q3", "direction"))


def cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Share of each first-purchase-month cohort buying again k months later."""
    done = completed(orders).join(customers.select("CUSTOMER_ID"), "CUSTOMER_ID", "left_semi")
    active = done.select("CUSTOMER_ID", month_start("ORDER_DATE").alias("month")).distinct()
    cohort = active.groupBy("CUSTOMER_ID").agg(F.min("month").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = (active.join(cohort, "CUSTOMER_ID")
               .withColumn("month_offset",
                           F.months_between("month", "cohort_month").cast("int"))
               .groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active")))
    return (offsets.join(sizes, "cohort_month")
            .select("cohort_month", "month_offset", "cohort_size", "active",
                    (F.col("active") / F.col("cohort_size")).alias("retention")))


def rfm_segments(customers: DataFrame, orders: DataFrame, as_of: date = date(2025, 1, 1)) -> DataFrame:
    """Recency, frequency and monetary scores from 1 to 5 (5 best) for buying customers.

    A score is 1 + floor(5 * k / N) where k counts customers strictly worse;
    the counts come from a distributed rank, not a single-task window.
    """
    shared_root(orders.sparkSession)
    per_customer = (exact_revenue(completed(orders), F.max("ORDER_DATE").alias("last"),
                                  F.count(F.lit(1)).alias("frequency"))
                    .select("CUSTOMER_ID", F.col("revenue").alias("monetary"), "exact", "more.*"))
    base = (per_customer.join(customers.select("CUSTOMER_ID"), "CUSTOMER_ID", "left_semi")
            .withColumn("recency_days", F.datediff(F.lit(as_of), F.col("last")))).checkpoint()
    n = base.count()
    scored = count_below(base, "frequency", "_f_below")
    # Totals rank by their exact value, also beyond 38 digits; the double only places them in ranges.
    high, low = F.col("exact.high").cast("double") * float(HALF), F.col("exact.low").cast("double")
    near_zero = F.col("exact.high").isin(0, -1)
    scored = count_below(scored, "exact", "_m_below", position=F.when(near_zero, high + low).otherwise(high))
    scored = count_below(scored, "recency_days", "_r_below", descending=True)

    def score(c):
        return (F.lit(1) + F.floor(F.col(c) * 5 / F.lit(max(n, 1)))).cast("int")

    return scored.select(
        "CUSTOMER_ID", F.col("recency_days").cast("int").alias("recency_days"),
        F.col("frequency").cast("bigint").alias("frequency"),
        F.col("monetary").cast(NUMBER_SQL).alias("monetary"),
        score("_r_below").alias("r_score"), score("_f_below").alias("f_score"),
        score("_m_below").alias("m_score"),
    ).withColumn("segment", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                                     F.col("m_score").cast("string")))
