"""Full and incremental refreshes of the raw, curated and published layers."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.operators.load import (load_raw, loaded_lines, quarantine_bad_rows,
                                       quarantine_lines, stamp_load_time)
from stratalake.operators.validate import BROADCAST_BATCH_ROWS, assess_batches, batch_verdicts
from stratalake.operators.standing import keep_purged, without_withdrawn
from stratalake.schemas import CUSTOMER_COLUMNS, ORDER_COLUMNS, RAW_DDL
from stratalake.sources.catalog import (Warehouse, ensure_layers, point_table, point_tables, publish_view,
                                        read_view, write_version)
from stratalake.session import shared_root
from stratalake.sources.landing import Landing


def curate(raw: DataFrame, entity: str) -> DataFrame:
    """Business columns of a raw table: LOAD_TS dropped, nothing cleaned or deduplicated."""
    cols = CUSTOMER_COLUMNS if entity == "customers" else ORDER_COLUMNS
    return raw.select(*cols)


def _write_all(writes: list) -> list[str]:
    """Write several (rows, warehouse, table) versions as concurrent jobs; paths in order."""
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        futures = [pool.submit(write_version, df, wh, table) for df, wh, table in writes]
        return [f.result() for f in futures]


def full_refresh(spark: SparkSession, landing: Landing, wh: Warehouse) -> DataFrame:
    """Rebuild raw, quarantine, curated and published data from every landed file.

    Every new table version is written before any catalog entry moves, so a
    failure at any step leaves the previous tables and view readable and
    unchanged.  A rerun on the same files gives the same view, and the raw
    tables are replaced rather than appended to.
    """
    ensure_layers(spark, wh)
    validation_path = write_version(assess_batches(landing.batches), wh, f"{wh.raw_db}.feed_validation")
    # The stored verdicts are the lookup for every load below (one row per file, size checked).
    assessed = without_withdrawn(spark, wh, spark.read.parquet(validation_path))
    if assessed.count() <= BROADCAST_BATCH_ROWS:
        assessed = F.broadcast(assessed)

    # Independent writes run as concurrent Spark jobs; nothing is repointed until all succeed.
    raw_paths = dict(zip(("customers", "orders", "quarantine"), _write_all([
        (keep_purged(spark, wh, load_raw(landing, "customers", assessed)), wh, wh.customers_raw),
        (load_raw(landing, "orders", assessed), wh, wh.orders_raw),
        (quarantine_bad_rows(landing, assessed), wh, wh.quarantine)])))
    quarantine_path = raw_paths.pop("quarantine")
    curated_paths = dict(zip(("customers", "orders"), _write_all([
        (curate(spark.read.parquet(raw_paths["customers"]), "customers"), wh, wh.customers),
        (curate(spark.read.parquet(raw_paths["orders"]), "orders"), wh, wh.orders)])))

    point_tables(spark, [
        (f"{wh.raw_db}.feed_validation", validation_path, None),
        (wh.customers_raw, raw_paths["customers"], RAW_DDL["customers"]),
        (wh.orders_raw, raw_paths["orders"], RAW_DDL["orders"]),
        (wh.quarantine, quarantine_path, None),
        (wh.customers, curated_paths["customers"], None),
        (wh.orders, curated_paths["orders"], None)], lambda: publish_view(spark, wh))
    return read_view(spark, wh)


def curate_table(spark: SparkSession, wh: Warehouse, entity: str) -> DataFrame:
    """Store the business columns of the raw table as the curated table and return it."""
    raw_table = wh.customers_raw if entity == "customers" else wh.orders_raw
    target = wh.customers if entity == "customers" else wh.orders
    path = write_version(curate(spark.table(raw_table), entity), wh, target)
    point_table(spark, target, path)
    return spark.table(target)


def load_raw_table(spark: SparkSession, landing: Landing, wh: Warehouse, entity: str,
                   assessed: DataFrame | None = None) -> DataFrame:
    """Replace the raw table of ``entity`` with the coercible lines of accepted files."""
    ensure_layers(spark, wh)
    table = wh.customers_raw if entity == "customers" else wh.orders_raw
    verdicts = assess_batches(landing.batches) if assessed is None else assessed
    rows = load_raw(landing, entity, without_withdrawn(spark, wh, verdicts))
    path = write_version(keep_purged(spark, wh, rows) if entity == "customers" else rows, wh, table)
    point_table(spark, table, path, RAW_DDL[entity])
    return spark.table(table)


class IncrementalOrderStore:
    """An append-only raw order table fed file by file, each file exactly once.

    Every run writes its rows and quarantined lines into a folder of its own
    and then commits by writing the list of file names it loaded.  Readers see
    only committed runs, so a run stopped at any point contributes nothing,
    and the next run picks its files up again.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.data = f"{self.root}/rows"
        self.rejects = f"{self.root}/quarantine"
        self.log = f"{self.root}/loaded_files"

    def _committed(self, spark: SparkSession) -> DataFrame | None:
        try:
            return spark.read.parquet(self.log)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise

    def loaded_file_names(self, spark: SparkSession) -> DataFrame:
        log = self._committed(spark)
        if log is None:
            return spark.createDataFrame([], "file_name string, run string")
        return log.select("file_name", "run")

    def run(self, spark: SparkSession, landing: Landing, landed_until=None,
            stop_before_commit: bool = False) -> str:
        """Load accepted order files not loaded before; returns the run id.

        ``landed_until`` limits the run to files landed up to that time, as a
        scheduled run sees them.  ``stop_before_commit`` ends the run after
        its rows are written but before it commits, as an interrupted run does.
        """
        shared_root(spark)
        run_id = "r" + uuid.uuid4().hex
        assessed = batch_verdicts(landing.batches)
        if landed_until is not None:
            assessed = assessed.where(F.col("landed_at") <= F.lit(landed_until))
        done = self.loaded_file_names(spark).select("file_name")
        new_files = assessed.join(done, "file_name", "left_anti").checkpoint()
        if new_files.count() <= BROADCAST_BATCH_ROWS:
            new_files = F.broadcast(new_files)
        # Joining the new files' verdicts leaves only their lines.
        lines = loaded_lines(landing, "orders", new_files)
        stamp_load_time(lines, "orders").write.parquet(f"{self.data}/run={run_id}")
        quarantine_lines(landing, "orders", new_files).write.parquet(f"{self.rejects}/run={run_id}")
        if stop_before_commit:
            return run_id
        # Every first delivery handled by this run is recorded, loaded or rejected,
        # so no later run loads or quarantines it again.  The list is one file: it is there in full or not at all.
        (new_files.where((F.col("entity") == "orders") & F.col("first_delivery"))
         .select("file_name", "batch_id", "accepted").coalesce(1)
         .write.parquet(f"{self.log}/run={run_id}"))
        return run_id

    def _read_committed(self, spark: SparkSession, folder: str) -> DataFrame | None:
        log = self._committed(spark)
        if log is None:
            return None
        runs = log.select("run").distinct()
        # One row per committed run: a small lookup next to the rows.
        return spark.read.parquet(folder).join(F.broadcast(runs), "run", "left_semi").drop("run")

    def table(self, spark: SparkSession) -> DataFrame:
        rows = self._read_committed(spark, self.data)
        if rows is None:
            return spark.createDataFrame([], RAW_DDL["orders"].replace(
                " DEFAULT localtimestamp()", ""))
        return rows

    def quarantine(self, spark: SparkSession) -> DataFrame:
        rows = self._read_committed(spark, self.rejects)
        if rows is None:
            return spark.createDataFrame(
                [], "entity string, batch_id bigint, line_no bigint, reason string, "
                    "bad_column string, raw_value string")
        return rows
