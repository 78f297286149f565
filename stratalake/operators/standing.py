"""Decisions that later loads respect: purged personal data, merged customer ids and withdrawn files.

They are stored as tables of customer or batch ids.  A load that finds them
applies them to its own rows, so landing the same files again undoes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.sources.catalog import Warehouse, table_exists

PERSONAL_COLUMNS = ["FIRST_NAME", "LAST_NAME", "EMAIL"]


def without_personal_data(rows: DataFrame, purged: DataFrame) -> DataFrame:
    """``rows`` with names and EMAIL set to NULL where CUSTOMER_ID is one of ``purged``."""
    personal = {name for c in PERSONAL_COLUMNS for name in (c, f"{c}_TEXT")}
    marked = rows.join(purged.select("CUSTOMER_ID", F.lit(True).alias("_purged")), "CUSTOMER_ID", "left")
    return marked.select(*[F.when(F.col("_purged").isNull(), F.col(c)).alias(c) if c in personal else F.col(c)
                           for c in rows.columns])


def keep_purged(spark: SparkSession, wh: Warehouse, customers: DataFrame) -> DataFrame:
    """Customer rows of a load, without the personal data of customers purged earlier."""
    if not table_exists(spark, wh.purged_customers):
        return customers
    return without_personal_data(customers, spark.table(wh.purged_customers))


def without_withdrawn(spark: SparkSession, wh: Warehouse, rows: DataFrame) -> DataFrame:
    """Files, or lines of files, by ``batch_id`` without those of files withdrawn earlier."""
    if not table_exists(spark, wh.withdrawn_files):
        return rows
    return rows.join(spark.table(wh.withdrawn_files).select("batch_id"), "batch_id", "left_anti")


def under_staying_ids(orders: DataFrame, merged: DataFrame) -> DataFrame:
    """``orders`` with every merged CUSTOMER_ID replaced by the id that it became."""
    return (orders.join(merged.select("CUSTOMER_ID", "merge_into"), "CUSTOMER_ID", "left")
            .withColumn("CUSTOMER_ID", F.coalesce("merge_into", "CUSTOMER_ID")).select(*orders.columns))


def follow_merges(spark: SparkSession, wh: Warehouse, entity: str, rows: DataFrame) -> DataFrame:
    """Rows of a load after earlier merges: orders move to the staying id, customer lines of merged ids are left out."""
    if not table_exists(spark, wh.merged_customers):
        return rows
    merged = spark.table(wh.merged_customers)
    return under_staying_ids(rows, merged) if entity == "orders" else rows.join(merged, "CUSTOMER_ID", "left_anti")
