"""How customers and revenue develop: survival of buyers, revenue still to come, and lasting changes of level."""

from __future__ import annotations

from datetime import date
from itertools import accumulate
from math import inf, lcm, log

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratalake.functions.coerce import month_start
from stratalake.plans.reports import completed, known_completed_with_country
from stratalake.schemas import NUMBER_SQL


def customer_survival(customers: DataFrame, orders: DataFrame, until: date, quiet_days: int = 90) -> DataFrame:
    """Kaplan-Meier estimate of how long the customers of each signup month keep buying.

    A customer is lost ``quiet_days`` after an order that no other follows by
    then.  Whoever is not lost on the day ``until`` was only watched up to it,
    and counts as at risk until then.  Order days are first made distinct, so
    a customer has at most one row for each day.
    """
    days = (completed(orders).where(F.col("ORDER_DATE") <= F.lit(until)).select("CUSTOMER_ID", "ORDER_DATE").distinct()
            .withColumn("next", F.lead("ORDER_DATE").over(Window.partitionBy("CUSTOMER_ID").orderBy("ORDER_DATE"))))
    silent = F.coalesce(F.datediff("next", "ORDER_DATE") > quiet_days, F.lit(True))
    lives = days.groupBy("CUSTOMER_ID").agg(
        F.min("ORDER_DATE").alias("first"), F.min(F.when(silent, F.date_add("ORDER_DATE", quiet_days))).alias("loss"))
    ended = (lives.join(customers.select("CUSTOMER_ID", "SIGNUP_DATE"), "CUSTOMER_ID")
             .groupBy(month_start("SIGNUP_DATE").alias("cohort_month"),
                      F.datediff(F.least("loss", F.lit(until)), "first").alias("days"))
             .agg(F.count(F.lit(1)).alias("ended"), F.count(F.when(F.col("loss") <= F.lit(until), 1)).alias("lost")))
    by_days = Window.partitionBy("cohort_month").orderBy("days")
    at_risk = F.sum("ended").over(by_days.rowsBetween(0, Window.unboundedFollowing))
    return (ended.withColumn("at_risk", at_risk).where("lost > 0")
            .withColumn("survival", F.product(1 - F.col("lost") / F.col("at_risk")).over(by_days))
            .select("cohort_month", "days", "at_risk", "lost", "survival"))


def expected_final_revenue(restated: DataFrame, last_close: date = date(2024, 12, 1), final_age: int = 23) -> DataFrame:
    """Each month's revenue as known at ``last_close``, and what is to be expected in the end.

    ``restated`` is the revenue of each order month at each later close.  Its
    mean growth from one age to the next over all months (a chain ladder)
    carries the known revenue on to ``final_age`` months.
    """
    aged = restated.select("order_month", "close_month", F.col("revenue").cast("double").alias("now"), "revenue",
                           F.months_between("close_month", "order_month").cast("int").alias("age"))
    by_age = Window.partitionBy("order_month").orderBy("age")
    pairs = (aged.withColumn("next", F.lead("now").over(by_age)).withColumn("next_age", F.lead("age").over(by_age))
             .where("next_age = age + 1"))
    sums = pairs.groupBy("age").agg(F.sum("now").alias("now"), F.sum("next").alias("next"))
    growth = F.coalesce(F.when(F.col("now") != 0, F.col("next") / F.col("now")), F.lit(1.0))
    # One row for each age.
    ages = aged.sparkSession.range(final_age).select(F.col("id").cast("int").alias("age"))
    later = Window.orderBy(F.desc("age"))
    factors = ages.join(sums, "age", "left").select("age", F.product(growth).over(later).alias("factor"))
    return (aged.where(F.col("close_month") == F.lit(last_close)).join(factors, "age", "left")
            .select("order_month", F.col("revenue").cast(NUMBER_SQL).alias("known_revenue"),
                    (F.col("now") * F.coalesce("factor", F.lit(1.0))).alias("expected_revenue")))


def level_changes(values: list[int], shortest: int = 4) -> list[int]:
    """Starts of the stretches with a level of their own, after the first one.

    The split with the least cost counts: squared distances from each stretch's
    mean, plus a penalty for each change that grows with the noise between
    neighbours.  Of equal splits the one with fewest, then earliest changes
    counts.  ``values`` are whole numbers, so costs are compared exactly.
    """
    n = len(values)
    sums, squares = [0, *accumulate(values)], [0, *accumulate(v * v for v in values)]
    unit = lcm(*range(1, n + 1))

    def cost(i: int, j: int) -> int:
        return unit * (squares[j] - squares[i]) - unit // (j - i) * (sums[j] - sums[i]) ** 2

    noise = sum((b - a) ** 2 for a, b in zip(values, values[1:])) / max(1, n - 1) / 2
    # For each end, the best split of the values before it into one stretch more each time.
    best = {j: (cost(0, j), ()) for j in range(shortest, n + 1)} or {n: (cost(0, n), ())}
    chosen, least, changes = (), inf, 0
    while n in best:
        total = best[n][0] / unit + 2 * log(n) * noise * changes
        if total < least:
            chosen, least = best[n][1], total
        changes += 1
        best = {j: min((best[i][0] + cost(i, j), (*best[i][1], i)) for i in best if i <= j - shortest)
                for j in range((changes + 1) * shortest, n + 1)}
    return list(chosen)


def revenue_change_points(customers: DataFrame, orders: DataFrame, first: date = date(2023, 1, 2), weeks: int = 104,
                          low: int = 100, high: int = 5000) -> DataFrame:
    """Stretches of weeks in which a country's completed revenue stayed on one level.

    Only amounts from ``low`` to ``high`` count.  Spark sums the weeks; a
    country is then one row with ``weeks`` numbers.
    """
    done = known_completed_with_country(customers, orders).where(F.col("AMOUNT").between(low, high))
    week = F.floor(F.datediff("ORDER_DATE", F.lit(first)) / 7).cast("int")
    sums = done.groupBy("COUNTRY", week.alias("week")).agg(F.sum("AMOUNT").cast("bigint").alias("revenue"))
    series = sums.groupBy("COUNTRY").agg(F.map_from_entries(F.collect_list(F.struct("week", "revenue"))).alias("known")).select(
        "COUNTRY", F.transform(F.sequence(F.lit(0), F.lit(weeks - 1)),
                               lambda k: F.coalesce(F.try_element_at("known", k), F.lit(0))).alias("revenue"))

    @F.pandas_udf("array<int>")
    def changes(revenue: pd.Series) -> pd.Series:
        return revenue.map(lambda values: level_changes([int(v) for v in values]))

    starts = F.concat(F.array(F.lit(0)), changes("revenue"))
    stretches = series.withColumn("starts", starts).select("COUNTRY", "revenue", "starts", F.posexplode("starts").alias("k", "start"))
    end = F.coalesce(F.try_element_at("starts", F.col("k") + 2), F.lit(weeks))
    total = F.aggregate(F.slice("revenue", F.col("start") + 1, end - F.col("start")), F.lit(0).cast("bigint"), lambda a, b: a + b)
    mean = stretches.select("COUNTRY", F.date_add(F.lit(first), F.col("start") * 7).alias("from_week"),
                            F.date_add(F.lit(first), (end - 1) * 7).alias("to_week"), (total / (end - F.col("start"))).alias("weekly_revenue"))
    before = F.lag("weekly_revenue").over(Window.partitionBy("COUNTRY").orderBy("from_week"))
    return mean.withColumn("change", F.col("weekly_revenue") - before)
