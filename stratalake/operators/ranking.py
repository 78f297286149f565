"""Exact global ranks without pulling all rows into one task.

``Window.orderBy`` with no partition sends a whole table to a single task.
Instead, distinct values are cut into contiguous ranges by approximate
quantiles (a bounded list), each range is ranked in its own task, and a
table with one row per range (bounded by the range count) supplies the
offset of all earlier ranges.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratalake.session import shared_root

RANGES = 64


def count_below(df: DataFrame, value: str, out: str, ranges: int = RANGES, descending: bool = False,
                position: Column | None = None) -> DataFrame:
    """Add ``out``: the number of rows of ``df`` whose ``value`` is strictly smaller.

    With ``descending`` it counts rows whose value is strictly larger.  Ties
    share a count.  ``value`` must not be NULL.  ``position`` is a double that
    never falls as ``value`` rises, and places values in ranges; it is needed
    where ``value`` is no number.  The distinct values and their counts are
    checkpointed once.
    """
    key = F.col(value).cast("double") if position is None else position
    shared_root(df.sparkSession)
    counts = (df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_key", -key if descending else key).checkpoint())
    cuts = set(counts.approxQuantile("_key", [i / ranges for i in range(1, ranges)], 0.001)) or {0.0}
    bucketed = Bucketizer(splits=[float("-inf"), *sorted(cuts), float("inf")], inputCol="_key",
                          outputCol="_range").transform(counts)
    # One row per range: small by construction, so it is broadcast.
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (bucketed.groupBy("_range").agg(F.sum("_n").alias("_range_n"))
               .select("_range", F.coalesce(F.sum("_range_n").over(earlier), F.lit(0)).alias("_offset")))
    ordered = F.col(value).desc() if descending else F.col(value).asc()
    local = Window.partitionBy("_range").orderBy(ordered).rowsBetween(Window.unboundedPreceding, -1)
    ranked = (bucketed.withColumn("_before", F.coalesce(F.sum("_n").over(local), F.lit(0)))
              .join(F.broadcast(offsets), "_range")
              .select(value, (F.col("_before") + F.col("_offset")).alias(out)))
    return df.join(ranked, value)


def numbered(df: DataFrame, order: list[Column], out: str) -> DataFrame:
    """Add ``out``: 1, 2, ... without gaps in ``order``, which must leave no ties.

    Rows are sorted into ranges, numbered within each, and moved up by the
    rows of all earlier ranges (one broadcast row per partition of the sort).
    """
    shared_root(df.sparkSession)
    # The high bits of the increasing id name the partition, the low 33 bits the row within it.
    placed = df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_place", 33).alias("_part")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(part).agg(F.count(F.lit(1)).alias("_rows")).select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    row = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return (placed.withColumn("_part", F.shiftright("_place", 33)).join(F.broadcast(offsets), "_part")
            .withColumn(out, row + F.col("_offset") + 1).drop("_place", "_part", "_offset"))
