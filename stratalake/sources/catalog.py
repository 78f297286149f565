"""Tables and views of the three layers in the session catalog.

Each table is an external Parquet table whose data lives in a version folder
under the warehouse root.  Replacing a table writes a new version folder
first and only then points the catalog entry at it, so a failed write leaves
the previous version readable, and views over the table see the new rows
without being redefined.  Old version folders are left in place for readers
that still hold them; nothing here deletes data.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stratalake.schemas import RAW_DDL, VIEW_COLUMNS


@dataclass(frozen=True)
class Warehouse:
    """Where the layers live: a root folder and one database per layer."""

    root: str
    raw_db: str = "raw_stage"
    curated_db: str = "curated_mart"
    publish_db: str = "publish_reporting"

    @property
    def customers_raw(self) -> str:
        return f"{self.raw_db}.customers_raw"

    @property
    def orders_raw(self) -> str:
        return f"{self.raw_db}.orders_raw"

    @property
    def quarantine(self) -> str:
        return f"{self.raw_db}.quarantine"

    @property
    def load_log(self) -> str:
        return f"{self.raw_db}.loaded_files"

    @property
    def customers(self) -> str:
        return f"{self.curated_db}.customers"

    @property
    def orders(self) -> str:
        return f"{self.curated_db}.orders"

    @property
    def current_customers(self) -> str:
        return f"{self.curated_db}.current_customers"

    @property
    def current_orders(self) -> str:
        return f"{self.curated_db}.current_orders"

    @property
    def customer_history(self) -> str:
        return f"{self.curated_db}.customer_history"

    @property
    def customer_last_texts(self) -> str:
        return f"{self.curated_db}.customer_history_last_texts"

    @property
    def purged_customers(self) -> str:
        return f"{self.curated_db}.purged_customers"

    @property
    def merged_customers(self) -> str:
        return f"{self.curated_db}.merged_customers"

    @property
    def repaired_orders(self) -> str:
        return f"{self.raw_db}.repaired_orders"

    @property
    def withdrawn_files(self) -> str:
        return f"{self.raw_db}.withdrawn_files"

    @property
    def withdrawn_orders(self) -> str:
        return f"{self.curated_db}.withdrawn_orders"

    @property
    def customer_orders(self) -> str:
        return f"{self.publish_db}.customer_orders"

    def version_path(self, table: str) -> str:
        db, name = table.split(".")
        return f"{self.root.rstrip('/')}/{db}/{name}/v-{uuid.uuid4().hex}"


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a layer's database when missing; other tables in it are untouched."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{loc}")


def ensure_layers(spark: SparkSession, wh: Warehouse) -> None:
    for db in (wh.raw_db, wh.curated_db, wh.publish_db):
        ensure_database(spark, db, f"{wh.root.rstrip('/')}/{db}.db")


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def point_table(spark: SparkSession, table: str, location: str, ddl: str | None = None) -> None:
    """Make ``table`` read the Parquet data at ``location`` (one catalog step)."""
    if table_exists(spark, table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.catalog.refreshTable(table)
    else:
        cols = f" ({ddl})" if ddl else ""
        spark.sql(f"CREATE TABLE {table}{cols} USING parquet LOCATION '{location}'")


def table_location(spark: SparkSession, table: str) -> str:
    """Where the data of a table lies."""
    about = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'")
    return about.first()["data_type"]


def point_tables(spark: SparkSession, moves: list[tuple[str, str, str | None]], publish: Callable[[], object]) -> None:
    """Point several tables (table, location, column list) at new data and run ``publish``, or change nothing.

    If any step fails, tables that had moved point at their earlier data again before the error is raised.
    """
    earlier = {table: table_location(spark, table) for table, _, _ in moves if table_exists(spark, table)}
    moved = []
    try:
        for table, location, ddl in moves:
            moved.append(table)
            point_table(spark, table, location, ddl)
        publish()
    except BaseException:
        for table in moved:
            if table in earlier:
                spark.sql(f"ALTER TABLE {table} SET LOCATION '{earlier[table]}'")
                spark.catalog.refreshTable(table)
        raise


def write_version(df: DataFrame, wh: Warehouse, table: str) -> str:
    """Write rows to a new version folder of ``table`` and return its path."""
    path = wh.version_path(table)
    df.write.mode("errorifexists").parquet(path)
    return path


def replace_table(spark: SparkSession, wh: Warehouse, table: str, df: DataFrame) -> None:
    """Store a query result as ``table``, replacing earlier content.

    The result is written in full before the catalog entry moves, so the old
    rows stay readable if the write fails.  Later changes to the source do not
    show in the stored copy.
    """
    path = write_version(df, wh, table)
    point_table(spark, table, path)


def reset_table(spark: SparkSession, wh: Warehouse, table: str, ddl: str) -> None:
    """Create or empty a typed table by pointing it at a new empty version folder."""
    path = wh.version_path(table)
    empty = spark.createDataFrame([], ddl_to_schema(spark, ddl))
    empty.write.mode("errorifexists").parquet(path)
    point_table(spark, table, path, ddl)


def ddl_to_schema(spark: SparkSession, ddl: str):
    """Schema of a column list, ignoring column defaults."""
    from pyspark.sql.types import StructType
    parts = [p.split(" DEFAULT ")[0] for p in ddl.split(", ")]
    return StructType.fromDDL(", ".join(parts))


def reset_raw_table(spark: SparkSession, wh: Warehouse, entity: str) -> str:
    table = wh.customers_raw if entity == "customers" else wh.orders_raw
    reset_table(spark, wh, table, RAW_DDL[entity])
    return table


def append_rows(df: DataFrame, table: str) -> None:
    """Append rows to a table, matching columns by name."""
    spark = df.sparkSession
    order = [f.name for f in spark.table(table).schema.fields]
    df.select(*order).write.insertInto(table, overwrite=False)


# The published report: every curated customer with its curated orders
# (customers LEFT JOIN orders on CUSTOMER_ID).  It is written as the matched
# pairs plus the customers without any order, so that adaptive execution can
# split a customer with very many orders across tasks; the rows are the same.
CUSTOMER_ORDERS_SQL = """
SELECT c.CUSTOMER_ID, c.FIRST_NAME, c.LAST_NAME, c.COUNTRY,
       o.ORDER_ID, o.ORDER_DATE, o.AMOUNT
FROM {customers} c
JOIN {orders} o
  ON c.CUSTOMER_ID = o.CUSTOMER_ID
UNION ALL
SELECT c.CUSTOMER_ID, c.FIRST_NAME, c.LAST_NAME, c.COUNTRY,
       CAST(NULL AS DECIMAL(38,0)), CAST(NULL AS DATE), CAST(NULL AS DECIMAL(38,0))
FROM {customers} c
LEFT ANTI JOIN (SELECT DISTINCT CUSTOMER_ID FROM {orders}) o
  ON c.CUSTOMER_ID = o.CUSTOMER_ID
"""


def publish_view(spark: SparkSession, wh: Warehouse) -> str:
    """Define or redefine the customer_orders view over the curated tables."""
    sql = CUSTOMER_ORDERS_SQL.format(customers=wh.customers, orders=wh.orders)
    spark.sql(f"CREATE OR REPLACE VIEW {wh.customer_orders} AS {sql}")
    return wh.customer_orders


def read_view(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return spark.table(wh.customer_orders).select(*VIEW_COLUMNS)
