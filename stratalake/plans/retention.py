"""Monthly versions of the customer table, and their removal when their time is up.

All versions are partitions of one managed table, so Spark deletes their files
when they are dropped.  A log tells which partition holds a version and whether
it can still be read.  Versions to keep are first written anew without purged
personal data, then the log is replaced in one step, and only then are files
deleted: whoever begins to read a kept version finds it at any time.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratalake.functions.coerce import normalize_code
from stratalake.operators.standing import PERSONAL_COLUMNS, without_personal_data
from stratalake.schemas import CUSTOMER_COLUMNS, LANDING_ORDER
from stratalake.session import shared_root
from stratalake.sources.catalog import Warehouse, ensure_layers, replace_table


def monthly_customers(lines: DataFrame, first: date, last: date) -> DataFrame:
    """Current customers as known at the end of each month from ``first`` to ``last``, with ``version_month``.

    Each customer is reduced to the last line per landing month, which counts
    from that month until the customer's next one.
    """
    landed = F.greatest(F.trunc("landed_at", "month"), F.lit(first))
    values = CUSTOMER_COLUMNS[1:]
    by_month = lines.groupBy("CUSTOMER_ID", landed.alias("since")).agg(
        F.max_by(F.struct(*values), F.struct(*LANDING_ORDER)).alias("v"))
    until = F.lead("since").over(Window.partitionBy("CUSTOMER_ID").orderBy("since"))
    to = F.coalesce(F.add_months("until", -1), F.lit(last))
    return (by_month.withColumn("until", until).where(F.col("since") <= F.lit(last))
            .withColumn("version_month", F.explode(F.sequence("since", F.least(to, F.lit(last)), F.expr("interval 1 month"))))
            .select("CUSTOMER_ID", *[F.col(f"v.{c}").alias(c) for c in values], "version_month")
            .withColumn("COUNTRY", normalize_code("COUNTRY")).withColumn("STATUS", normalize_code("STATUS")))


class CustomerVersions:
    """The stored monthly versions of a warehouse's customers.

    Only versions that this object has stored are deleted.  Those of earlier
    runs are marked in the log; dropping their partitions is left to whoever
    owns the storage.
    """

    def __init__(self, spark: SparkSession, wh: Warehouse) -> None:
        self.spark, self.wh = spark, wh
        self.table, self.log_table = f"{wh.curated_db}.customer_versions", f"{wh.curated_db}.customer_version_log"
        self.stored: set[tuple[date, int]] = set()

    def log(self) -> DataFrame:
        """One row for each version: its month, revision, whether it can be read, its customers, and the purged ones."""
        return self.spark.table(self.log_table)

    def read(self, month: date) -> DataFrame:
        """The customers of a kept version."""
        row = self.log().where((F.col("version_month") == F.lit(month)) & F.col("kept")).first()
        if row is None:
            raise LookupError(f"the customer table of {month} is not kept")
        return (self.spark.table(self.table).where((F.col("version_month") == F.lit(month)) & (F.col("revision") == row.revision))
                .drop("version_month", "revision"))

    def store(self, lines: DataFrame, first: date, last: date) -> None:
        """Store a version for each month from ``first`` to ``last``, from loaded customer lines."""
        ensure_layers(self.spark, self.wh)
        rows = monthly_customers(lines, first, last).withColumn("revision", F.lit(0))
        # One file for each version, or several for a large one.
        rows.repartition("version_month").write.partitionBy("version_month", "revision").format("parquet").saveAsTable(self.table)
        counts = self.spark.table(self.table).groupBy("version_month").agg(F.count(F.lit(1)).alias("customers"))
        months = self.spark.range(1).select(F.explode(F.sequence(
            F.lit(first), F.lit(last), F.expr("interval 1 month"))).alias("version_month"))
        log = months.join(counts, "version_month", "left").select(
            "version_month", F.lit(0).alias("revision"), F.lit(True).alias("kept"),
            F.coalesce("customers", F.lit(0)).alias("customers"), F.lit(0).cast("bigint").alias("purged_customers"))
        replace_table(self.spark, self.wh, self.log_table, log)
        self.stored |= {(r.version_month, 0) for r in self.log().select("version_month").collect()}

    def expire(self, keep_from: date, purged: DataFrame) -> DataFrame:
        """Delete the versions before ``keep_from``, and the personal data of ``purged`` customers in the others; return the log.

        Versions without such data stay as they are, so a second run changes nothing.
        """
        # Read twice below, and costly to work out.
        shared_root(self.spark)
        purged = purged.select("CUSTOMER_ID").distinct().checkpoint()
        log = self.log().where("kept").select("version_month", "revision")
        rows = self.spark.table(self.table).where(F.col("version_month") >= F.lit(keep_from)).join(log, ["version_month", "revision"])
        named = F.lit(False)
        for column in PERSONAL_COLUMNS:
            named = named | F.col(column).isNotNull()
        found = {r.version_month: r for r in rows.join(purged, "CUSTOMER_ID", "left_semi").groupBy("version_month", "revision")
                 .agg(F.count(F.lit(1)).alias("customers"), F.max(named).alias("named")).collect()}
        renewed = [r for r in found.values() if r.named]
        if renewed:
            clean = rows.where(F.col("version_month").isin([r.version_month for r in renewed]))
            columns = self.spark.table(self.table).columns
            (without_personal_data(clean, purged).withColumn("revision", F.col("revision") + 1).select(*columns)
             .repartition("version_month").write.format("parquet").partitionBy("version_month", "revision")
             .mode("append").saveAsTable(self.table))
            self.stored |= {(r.version_month, r.revision + 1) for r in renewed}
        before = {r.version_month: r for r in self.log().collect()}
        after = [(month, r.revision + any(n.version_month == month for n in renewed), r.kept and month >= keep_from, r.customers,
                  (found[month].customers if month in found else 0) if r.kept and month >= keep_from else None)
                 for month, r in before.items()]
        # One row for each month.
        replace_table(self.spark, self.wh, self.log_table, self.spark.createDataFrame(after, self.log().schema).coalesce(1))
        readable = {(month, revision) for month, revision, kept, *_ in after if kept}
        for month, revision in sorted(self.stored - readable):
            self.spark.sql(f"ALTER TABLE {self.table} DROP IF EXISTS PARTITION (version_month = DATE '{month}', revision = {revision})")
        self.stored &= readable
        return self.log()
