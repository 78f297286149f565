"""Header checks that decide which delivered files are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratalake.functions.coerce import trim_space
from stratalake.schemas import REQUIRED_COLUMNS


def _required_for(entity_col) -> F.Column:
    cust = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS["customers"]])
    orders = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS["orders"]])
    return F.when(entity_col == "customers", cust).when(entity_col == "orders", orders)


def header_names(header_col) -> F.Column:
    """Header names split on commas after one trailing carriage return, trimmed and upper-cased."""
    text = F.regexp_replace(header_col, "\r$", "")
    return F.transform(F.split(text, ",", -1), lambda n: F.upper(trim_space(n)))


def assess_batches(batches: DataFrame) -> DataFrame:
    """Every batch column plus missing/extra header columns, first delivery and acceptance.

    A file name delivered again is not a first delivery; the earliest landing
    (then the smallest batch id) is.  Files missing a required column or
    re-delivered are not accepted.  The window is per file name over the small
    batch table, so it never sees feed lines.
    """
    names = header_names(F.col("header"))
    required = _required_for(F.col("entity"))
    missing = F.filter(required, lambda r: ~F.array_contains(names, r))
    extra = F.filter(names, lambda h: ~F.array_contains(required, h))
    first = Window.partitionBy("file_name").orderBy("landed_at", "batch_id")
    return (batches
            .withColumn("missing_columns", F.coalesce(missing, F.array().cast("array<string>")))
            .withColumn("extra_columns", extra)
            .withColumn("first_delivery", F.row_number().over(first) == 1)
            .withColumn("accepted", required.isNotNull() & (F.size("missing_columns") == 0)
                        & F.col("first_delivery")))


def validate_feed_headers(batches: DataFrame) -> DataFrame:
    """One row per delivered file with its header verdict."""
    return assess_batches(batches).select(
        "batch_id", "entity", "file_name", "missing_columns", "extra_columns",
        "first_delivery", "accepted")


# Batch verdicts up to this many rows (one per delivered file) are broadcast to the lines.
BROADCAST_BATCH_ROWS = 1_000_000


def batch_verdicts(batches: DataFrame, max_broadcast_rows: int = BROADCAST_BATCH_ROWS) -> DataFrame:
    """Assessed batches ready to join to feed lines, broadcast only when their size is checked.

    The verdict table has one row per delivered file.  Its rows are counted
    once; within ``max_broadcast_rows`` it is marked for broadcast, so lines
    are joined without moving them.  Beyond that it is left to a shuffle join,
    where adaptive execution splits the lines of an oversized file.
    """
    assessed = assess_batches(batches)
    if assessed.count() <= max_broadcast_rows:
        return F.broadcast(assessed)
    return assessed
