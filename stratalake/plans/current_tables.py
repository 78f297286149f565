"""Stored current tables kept up to date by merging loaded lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratalake.functions.coerce import normalize_code
from stratalake.operators.current import merge_latest
from stratalake.operators.standing import follow_merges, keep_purged, without_withdrawn
from stratalake.schemas import CUSTOMER_COLUMNS, LANDING_ORDER, ORDER_COLUMNS
from stratalake.sources.catalog import Warehouse, ensure_layers, replace_table, table_exists

_KEYS = {"customers": "CUSTOMER_ID", "orders": "ORDER_ID"}
_COLUMNS = {"customers": CUSTOMER_COLUMNS, "orders": ORDER_COLUMNS}
_CODES = {"customers": ["COUNTRY", "STATUS"], "orders": ["STATUS"]}


def current_table_name(wh: Warehouse, entity: str) -> str:
    return wh.current_customers if entity == "customers" else wh.current_orders


def merge_into_current(spark: SparkSession, wh: Warehouse, entity: str,
                       loaded: DataFrame) -> DataFrame:
    """Insert new keys and update changed ones in the stored current table.

    ``loaded`` holds loaded lines with batch_id, line_no and landed_at.  The
    stored table keeps those landing-order columns, so merging the same lines
    again changes nothing and merging file by file equals merging at once.
    Returns the business columns of the stored table.
    """
    ensure_layers(spark, wh)
    key = _KEYS[entity]
    values = [c for c in _COLUMNS[entity] if c != key]
    table = current_table_name(wh, entity)
    delivered = without_withdrawn(spark, wh, loaded.select(key, *values, *LANDING_ORDER))
    incoming = follow_merges(spark, wh, entity, delivered)
    if entity == "customers":
        incoming = keep_purged(spark, wh, incoming)
    if table_exists(spark, table):
        merged = merge_latest(spark.table(table), incoming, key, values)
    else:
        merged = merge_latest(incoming.limit(0), incoming, key, values)
    for code in _CODES[entity]:
        merged = merged.withColumn(code, normalize_code(code))
    replace_table(spark, wh, table, merged)
    return spark.table(table).select(*_COLUMNS[entity])
