"""Coercion of landed lines into typed rows, the raw load and the quarantine.

A line is loaded when its file is accepted and every coerced field coerces.
Lines of first deliveries that are not loaded go to the quarantine with a
reason, so that loaded plus quarantined lines add up to what arrived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratalake.functions.coerce import coerce_date, coerce_number
from stratalake.operators.validate import assess_batches
from stratalake.schemas import (DATE_COLUMNS, LOAD_TS, NUMBER_COLUMNS, REQUIRED_COLUMNS)
from stratalake.sources.landing import Landing

# Columns kept from each feed line to identify it and order it by arrival.
LINE_COLUMNS = ["batch_id", "line_no", "landed_at"]


def typed_lines(lines: DataFrame, assessed_batches: DataFrame, entity: str) -> DataFrame:
    """Feed lines of ``entity`` with their file's verdict and every business column coerced.

    Adds ``first_delivery``, ``accepted``, ``coerced`` (all fields coerce) and,
    for quarantine, ``bad_column``/``raw_value`` of the first failing field and
    whether any number failed.  ``<COL>_TEXT`` keeps each delivered value.
    Joining the batch verdicts is a lookup: pass :func:`batch_verdicts` output
    to broadcast them after a size check; otherwise the optimizer decides from
    its size estimate.
    """
    batches = (assessed_batches.where(F.col("entity") == entity)
               .select("batch_id", "landed_at", "first_delivery", "accepted"))
    df = lines.join(batches, "batch_id")
    required = REQUIRED_COLUMNS[entity]
    numbers = NUMBER_COLUMNS[entity]
    dates = DATE_COLUMNS[entity]
    cols = [F.col("batch_id"), F.col("line_no"), F.col("landed_at"),
            F.col("first_delivery"), F.col("accepted")]
    fails = {}
    for name in required:
        text = F.col(name.lower())
        if name in numbers:
            value = coerce_number(text)
            fails[name] = value.isNull()
        elif name in dates:
            value = coerce_date(text)
            fails[name] = value.isNull()
        else:
            value = text
        cols.append(value.alias(name))
        cols.append(text.alias(f"{name}_TEXT"))
    first_bad = None
    first_raw = None
    for name in reversed(required):
        if name in fails:
            first_bad = F.when(fails[name], F.lit(name)).otherwise(first_bad)
            first_raw = F.when(fails[name], F.col(name.lower())).otherwise(first_raw)
    any_fail = None
    for name in required:
        if name in fails:
            any_fail = fails[name] if any_fail is None else (any_fail | fails[name])
    number_fail = None
    for name in numbers:
        number_fail = fails[name] if number_fail is None else (number_fail | fails[name])
    cols += [(~any_fail).alias("coerced"), first_bad.alias("bad_column"),
             first_raw.alias("raw_value"), number_fail.alias("number_failed")]
    return df.select(*cols)


def coerced_once(typed: DataFrame, condition: Column) -> DataFrame:
    """Typed lines that meet ``condition``, each field coerced once.

    Spark would copy the coercions into a filter below them and run them twice,
    in code too long for the JVM to compile.  It leaves a filter in its place
    that also looks at the number of the partition, which is always true here.
    """
    numbered = typed.withColumn("_partition", F.spark_partition_id())
    return numbered.where(condition & (F.col("_partition") >= 0)).drop("_partition")


def loaded_lines(landing: Landing, entity: str, assessed_batches: DataFrame | None = None,
                 keep_text: bool = False) -> DataFrame:
    """Rows the raw load keeps, with batch_id, line_no and landed_at of their line."""
    assessed = assessed_batches if assessed_batches is not None else assess_batches(landing.batches)
    typed = typed_lines(landing.lines(entity), assessed.where("accepted"), entity)
    required = REQUIRED_COLUMNS[entity]
    extra = [f"{c}_TEXT" for c in required] if keep_text else []
    return coerced_once(typed, F.col("coerced")).select(*LINE_COLUMNS, *required, *extra)


def stamp_load_time(rows: DataFrame, entity: str) -> DataFrame:
    """Business columns plus LOAD_TS: one timestamp for the whole load, fixed when it runs."""
    return rows.select(*REQUIRED_COLUMNS[entity], F.localtimestamp().alias(LOAD_TS))


def load_raw(landing: Landing, entity: str, assessed_batches: DataFrame | None = None) -> DataFrame:
    """The typed raw table content of one entity, stamped with the load time."""
    return stamp_load_time(loaded_lines(landing, entity, assessed_batches), entity)


def quarantine_lines(landing: Landing, entity: str,
                     assessed_batches: DataFrame | None = None) -> DataFrame:
    """Lines of first deliveries left out of the raw load, with the reason."""
    assessed = assessed_batches if assessed_batches is not None else assess_batches(landing.batches)
    typed = typed_lines(landing.lines(entity), assessed.where("first_delivery"), entity)
    rejected = coerced_once(typed, ~(F.col("accepted") & F.col("coerced")))
    missing = ~F.col("accepted")
    return rejected.select(
        F.lit(entity).alias("entity"), "batch_id", "line_no",
        F.when(missing, "missing_column")
         .when(F.col("number_failed"), "bad_number")
         .otherwise("bad_date").alias("reason"),
        F.when(~missing, F.col("bad_column")).alias("bad_column"),
        F.when(~missing, F.col("raw_value")).alias("raw_value"))


def quarantine_bad_rows(landing: Landing, assessed_batches: DataFrame | None = None) -> DataFrame:
    """Rejected lines of both entities."""
    assessed = assessed_batches if assessed_batches is not None else assess_batches(landing.batches)
    return (quarantine_lines(landing, "customers", assessed)
            .unionByName(quarantine_lines(landing, "orders", assessed)))
