"""Current tables: the latest version of each customer and order.

The latest line per key is found with one aggregation (``max_by`` over the
landing order).  Spark sorts for it, so lines are dealt out by key first: a task
then sorts its share of the keys, not all lines of the large file that it read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratalake.functions.coerce import normalize_code
from stratalake.schemas import CUSTOMER_COLUMNS, LANDING_ORDER, ORDER_COLUMNS


def latest_by_key(rows: DataFrame, key: str, value_cols: list[str],
                  order_cols: list[str] = LANDING_ORDER, keep_order: bool = False,
                  valid: Column | None = None) -> DataFrame:
    """One row per key: the values of its greatest row in ``order_cols`` order.

    With ``valid``, rows failing it never win and keys without a valid row are
    left out.  Passing typed lines with their validity this way, instead of
    filtering them first, evaluates the coercions once rather than once in the
    filter and again in the projection.
    """
    kept = value_cols + (order_cols if keep_order else [])
    order = F.struct(*order_cols)
    if valid is not None:
        order = F.when(valid, order)
    latest = rows.repartition(key).groupBy(key).agg(F.max_by(F.struct(*kept), order).alias("_latest"))
    if valid is not None:
        latest = latest.where(F.col("_latest").isNotNull())
    return latest.select(key, *[F.col(f"_latest.{c}").alias(c) for c in kept])


def upsert_customers(loaded_customer_lines: DataFrame, keep_order: bool = False,
                     valid: Column | None = None) -> DataFrame:
    """Current customers from loaded lines carrying batch_id, line_no and landed_at.

    COUNTRY and STATUS are trimmed and upper-cased; names and EMAIL stay as delivered.
    ``valid`` lets typed, unfiltered lines be passed (see :func:`latest_by_key`).
    """
    values = CUSTOMER_COLUMNS[1:]
    latest = latest_by_key(loaded_customer_lines, "CUSTOMER_ID", values, keep_order=keep_order,
                           valid=valid)
    return (latest.withColumn("COUNTRY", normalize_code("COUNTRY"))
            .withColumn("STATUS", normalize_code("STATUS")))


def upsert_orders(loaded_order_lines: DataFrame, keep_order: bool = False,
                  valid: Column | None = None) -> DataFrame:
    """Current orders from loaded lines carrying batch_id, line_no and landed_at.

    The last line in landing order wins even when its ORDER_DATE is older;
    STATUS is trimmed and upper-cased.  ``valid`` lets typed, unfiltered lines
    be passed (see :func:`latest_by_key`).
    """
    values = ORDER_COLUMNS[1:]
    latest = latest_by_key(loaded_order_lines, "ORDER_ID", values, keep_order=keep_order,
                           valid=valid)
    return latest.withColumn("STATUS", normalize_code("STATUS"))


def merge_latest(current: DataFrame, incoming: DataFrame, key: str,
                 value_cols: list[str], order_cols: list[str] = LANDING_ORDER) -> DataFrame:
    """Merge new lines into a stored current table that keeps the landing-order columns.

    New keys are inserted and keys with a later line are updated.  Merging
    the same lines again, or merging file by file instead of all at once,
    gives the same table because the winner only depends on landing order.
    """
    cols = [key] + value_cols + order_cols
    both = current.select(*cols).unionByName(incoming.select(*cols))
    return latest_by_key(both, key, value_cols, order_cols, keep_order=True)
