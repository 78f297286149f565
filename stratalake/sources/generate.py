"""Reproducible synthetic customers and orders for trying the pipeline.

Every random value is drawn from a hash of (seed, column, id), so the rows do
not depend on partitioning or on which task computes them.  ``generate_*`` make
as many rows as asked for; ``stand_in_*`` replace the rows of real tables.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.operators.ranking import numbered
from stratalake.schemas import NUMBER_SQL

# Countries a generated customer is drawn from, uniformly.
COUNTRIES = ["US", "IN", "UK"]
# Status of every generated customer and order.
CUSTOMER_STATUS = "ACTIVE"
ORDER_STATUS = "COMPLETED"


def sequence_id(spark: SparkSession, n: int) -> DataFrame:
    """Dense ids 1..n in a column ``id``."""
    return spark.range(1, n + 1)


def template_string(pattern: str, id_col: Column) -> Column:
    """Fill ``{id}`` in ``pattern`` with the unpadded id, e.g. ``user{id}@mail.com``."""
    before, _, after = pattern.partition("{id}")
    return F.concat(F.lit(before), id_col.cast("string"), F.lit(after))


def hash_draw(seed: int, tag: str, id_col: Column) -> Column:
    """A 32-bit draw from the first 8 hex digits of md5("<seed>:<tag>:<id>")."""
    text = F.concat(F.lit(f"{seed}:{tag}:"), id_col.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def random_int(seed: int, tag: str, id_col: Column, lo: int, hi: int) -> Column:
    """Uniform whole number from lo to hi, both ends included."""
    return F.lit(lo) + F.pmod(hash_draw(seed, tag, id_col), F.lit(hi - lo + 1))


def random_choice(seed: int, tag: str, id_col: Column, values: list[str]) -> Column:
    """Uniform pick from ``values``."""
    pick = random_int(seed, tag, id_col, 1, len(values)).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), pick)


def run_date(as_of: date | None = None) -> Column:
    """The run date: a fixed day when given, else today's date."""
    return F.lit(as_of) if as_of else F.current_date()


def constant_status(value: str) -> Column:
    return F.lit(value)


def _customer_fields(seed: int, as_of: date | None) -> list[Column]:
    i = F.col("id")
    return [i.cast(NUMBER_SQL).alias("CUSTOMER_ID"),
            template_string("First{id}", i).alias("FIRST_NAME"),
            template_string("Last{id}", i).alias("LAST_NAME"),
            template_string("user{id}@mail.com", i).alias("EMAIL"),
            random_choice(seed, "country", i, COUNTRIES).alias("COUNTRY"),
            run_date(as_of).alias("SIGNUP_DATE"),
            constant_status(CUSTOMER_STATUS).alias("STATUS")]


def _order_fields(customer: Column, seed: int, as_of: date | None) -> list[Column]:
    i = F.col("id")
    return [i.cast(NUMBER_SQL).alias("ORDER_ID"),
            customer.cast(NUMBER_SQL).alias("CUSTOMER_ID"),
            run_date(as_of).alias("ORDER_DATE"),
            random_int(seed, "amount", i, 100, 5000).cast(NUMBER_SQL).alias("AMOUNT"),
            constant_status(ORDER_STATUS).alias("STATUS")]


def generate_customers(spark: SparkSession, n: int = 10, seed: int = 0,
                       as_of: date | None = None) -> DataFrame:
    """Customers 1..n with templated names and email, a random country and the run date."""
    return sequence_id(spark, n).select(*_customer_fields(seed, as_of))


def generate_orders(spark: SparkSession, n: int = 20, n_customers: int = 10, seed: int = 0,
                    as_of: date | None = None) -> DataFrame:
    """Orders 1..n for customers drawn from 1..n_customers, amounts from 100 to 5000."""
    customer = random_int(seed, "customer", F.col("id"), 1, n_customers)
    return sequence_id(spark, n).select(*_order_fields(customer, seed, as_of))


def _renumbered(rows: DataFrame, key: str, seed: int) -> DataFrame:
    """Each ``key`` with a number ``id`` from 1 up, dealt in an order that the seed draws."""
    drawn = rows.select(key, hash_draw(seed, "place", F.col(key)).alias("_draw"))
    return numbered(drawn, [F.col("_draw"), F.col(key)], "id").drop("_draw")


def stand_in_customers(customers: DataFrame, seed: int = 0, as_of: date | None = None) -> DataFrame:
    """A generated customer for every row of ``customers`` (unique CUSTOMER_ID), under a new number.

    Nothing of the real customer is left, so the rows can be handed to developers.
    """
    return _renumbered(customers, "CUSTOMER_ID", seed).select(*_customer_fields(seed, as_of))


def stand_in_orders(customers: DataFrame, orders: DataFrame, seed: int = 0, as_of: date | None = None) -> DataFrame:
    """A generated order for every row of ``orders`` (unique ORDER_ID), under a new number.

    It belongs to the stand-in of the order's customer (see ``stand_in_customers``
    with the same seed), so a join meets as many orders per customer as in the
    real tables.  Orders of unknown customers have a NULL CUSTOMER_ID.
    """
    people = _renumbered(customers, "CUSTOMER_ID", seed).withColumnRenamed("id", "person")
    ids = _renumbered(orders, "ORDER_ID", seed)
    return (orders.select("ORDER_ID", "CUSTOMER_ID").join(people, "CUSTOMER_ID", "left").join(ids, "ORDER_ID")
            .select(*_order_fields(F.col("person"), seed, as_of)))
