"""The landing zone: delivered files and their lines, kept as text.

``feed_batches`` has one row per delivered file; ``customer_feed`` and
``order_feed`` one row per data line with every CSV field as text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stratalake.schemas import FEED_TABLES


@dataclass(frozen=True)
class Landing:
    """The three landing tables of one landing zone."""

    batches: DataFrame
    customer_lines: DataFrame
    order_lines: DataFrame

    def lines(self, entity: str) -> DataFrame:
        return self.customer_lines if entity == "customers" else self.order_lines


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_landing(spark: SparkSession, folder: str) -> Landing:
    """Open the landing tables stored as Parquet under ``folder``."""
    return Landing(
        batches=read_table(spark, folder, "feed_batches"),
        customer_lines=read_table(spark, folder, FEED_TABLES["customers"]),
        order_lines=read_table(spark, folder, FEED_TABLES["orders"]),
    )
