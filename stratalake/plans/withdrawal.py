"""Taking back order files that their sender withdraws, from every stored table.

The withdrawn files are stored by batch id.  Later loads leave their lines out,
so landing the same files again does not bring them back.  Only orders whose
current version came in a withdrawn file are looked up in the landed lines.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.functions.coerce import normalize_code
from stratalake.operators.current import latest_by_key
from stratalake.operators.load import loaded_lines, stamp_load_time
from stratalake.operators.standing import follow_merges
from stratalake.plans.refresh import curate
from stratalake.schemas import LANDING_ORDER, ORDER_COLUMNS, RAW_DDL
from stratalake.sources.catalog import Warehouse, point_tables, publish_view, table_exists, write_version
from stratalake.sources.landing import Landing


def order_files_landed(assessed: DataFrame, first: date, last: date) -> DataFrame:
    """Accepted order files that landed from ``first`` to ``last``, both days included."""
    landed = F.to_date("landed_at").between(F.lit(first), F.lit(last))
    return assessed.where((F.col("entity") == "orders") & F.col("accepted") & landed).select("batch_id", "file_name")


def withdraw_order_files(spark: SparkSession, wh: Warehouse, landing: Landing, assessed: DataFrame, files: DataFrame) -> DataFrame:
    """Leave the stored orders as if ``files`` (batch_id, file_name) had never landed, and return what changed.

    An order is ``removed`` if it came in withdrawn files only, and has its last
    values; it is ``restored`` if an earlier or other line counts again and
    differs, and has the values of that line.  Withdrawing the same files again
    changes nothing.  The warehouse must hold the published and current tables.
    """
    if table_exists(spark, wh.withdrawn_files):
        files = files.unionByName(spark.table(wh.withdrawn_files)).distinct()
    files_path = write_version(files, wh, wh.withdrawn_files)
    withdrawn = spark.read.parquet(files_path).select("batch_id")
    remaining = loaded_lines(landing, "orders", assessed.join(withdrawn, "batch_id", "left_anti"))

    current, values = spark.table(wh.current_orders), ORDER_COLUMNS[1:]
    gone = current.join(withdrawn, "batch_id", "left_semi")
    lines = follow_merges(spark, wh, "orders", remaining.join(gone.select("ORDER_ID"), "ORDER_ID", "left_semi"))
    back = latest_by_key(lines, "ORDER_ID", values, LANDING_ORDER, keep_order=True).withColumn("STATUS", normalize_code("STATUS"))
    stands = current.join(withdrawn, "batch_id", "left_anti")
    current_path = write_version(stands.unionByName(back.select(*stands.columns)), wh, wh.current_orders)

    now = spark.read.parquet(current_path).select("ORDER_ID", F.struct(*values).alias("now"))
    both = gone.select("ORDER_ID", F.struct(*values).alias("before")).join(now, "ORDER_ID", "left")
    changes = both.where(~F.col("before").eqNullSafe(F.col("now"))).select(
        F.when(F.col("now").isNull(), "removed").otherwise("restored").alias("change"), "ORDER_ID",
        F.coalesce("now", "before").alias("v")).select("change", "ORDER_ID", "v.*")
    changes_path = write_version(changes, wh, wh.withdrawn_orders)

    rows = remaining.select(*ORDER_COLUMNS)
    if table_exists(spark, wh.repaired_orders):
        rows = rows.unionByName(spark.table(wh.repaired_orders).join(withdrawn, "batch_id", "left_anti").select(*ORDER_COLUMNS))
    raw_path = write_version(stamp_load_time(rows, "orders"), wh, wh.orders_raw)
    curated_path = write_version(curate(spark.read.parquet(raw_path), "orders"), wh, wh.orders)
    point_tables(spark, [(wh.withdrawn_files, files_path, None), (wh.withdrawn_orders, changes_path, None),
                         (wh.current_orders, current_path, None), (wh.orders_raw, raw_path, RAW_DDL["orders"]),
                         (wh.orders, curated_path, None)], lambda: publish_view(spark, wh))
    return spark.read.parquet(changes_path)
