"""Training shards in random order, by an external shuffle in two passes.

The first pass scatters the records over buckets that fit in a task's memory, by
a seeded hash of their ids.  The second gives every bucket a Fisher-Yates shuffle
and writes it.  The buckets, one after the other, are one random order of all
records; it is cut into shards whose record counts differ by one at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

MB = 1 << 20


def _bucket(docs: DataFrame, id: str, buckets: int, rows: int, seed: int) -> DataFrame:
    """``docs`` with the bucket of each record.

    An id that would fill a quarter of a bucket by itself, NULL included, is
    spread by the records' places in the table.  There are at most four such ids
    for each bucket.
    """
    placed = docs.withColumn("_place", F.monotonically_increasing_id())
    often = docs.groupBy(F.col(id).alias("_often")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > rows / buckets / 4 + 1)
    place = F.when(F.col("_n").isNotNull(), F.col("_place"))
    return (placed.join(F.broadcast(often), F.col(id).eqNullSafe(F.col("_often")), "left")
            .withColumn("_bucket", F.pmod(F.xxhash64(F.lit(seed), F.col(id), place), F.lit(buckets)).cast("int"))
            .drop("_place", "_often", "_n"))


def _shuffled(batches: Iterator[pa.RecordBatch], first: np.ndarray, shards: int, seed: int) -> Iterator[pa.RecordBatch]:
    """Shuffle the bucket that a task has read, and place its records in the shards; ``first`` has each bucket's start."""
    batches = list(batches)
    if not sum(batch.num_rows for batch in batches):
        return
    table = pa.Table.from_batches(batches)
    bucket = table["_bucket"][0].as_py()
    # Records arrive in any order, so they are put in a fixed one first: a task that runs again gives the same result.
    order = np.argsort(table["_order"].to_numpy(), kind="stable")
    np.random.default_rng([seed, bucket]).shuffle(order)
    place, total = first[bucket] + np.arange(len(order)), int(first[-1])
    shard = place * shards // total
    slot = place + (-shard * total) // shards
    table = (table.drop_columns(["_bucket", "_order"]).take(pa.array(order))
             .append_column("shard", pa.array(shard.astype(np.int32))).append_column("slot", pa.array(slot)))
    yield from table.to_batches(max_chunksize=2000)


def write_shuffled_shards(docs: DataFrame, path: str, shards: int, id: str = "doc_id", text: str = "text",
                          seed: int = 0, bucket_mb: int = 32) -> DataFrame:
    """Write all records of ``docs`` in random order to ``shards`` folders under the new folder ``path``, and read them back.

    The result has the columns of ``docs``, ``shard`` from 0 and ``slot``, the
    place in the shard from 0; columns of ``docs`` with these names are
    replaced.  A shard's files, by name, hold its records in the order of their
    slots.  The same records, ids and ``seed`` give the same shards.  Repeated
    records are all kept, and so are NULL texts.

    ``bucket_mb`` is the amount of text that a task shuffles in memory; for
    very large tables use as much as executors can hold, as Spark handles some
    100,000 buckets well.  ``docs`` should be a stored table, whose records keep
    their places if a task has to run again.
    """
    spark, docs = docs.sparkSession, docs.drop("shard", "slot")
    size = docs.agg(F.count(F.lit(1)).alias("rows"), F.sum(F.octet_length(text)).alias("bytes")).first()
    buckets = 1 + (size.bytes or 0) // (bucket_mb * MB)
    placed = _bucket(docs, id, buckets, size.rows, seed)
    first = np.zeros(buckets + 1, dtype=np.int64)
    # One number for each bucket.
    for bucket, n in placed.groupBy("_bucket").count().collect():
        first[bucket + 1] = n
    schema = StructType([*docs.schema.fields]).add("shard", IntegerType()).add("slot", LongType())
    ordered: Column = F.xxhash64(F.lit(seed), F.col(id), F.col(text))
    (placed.withColumn("_order", ordered).repartitionById(buckets, "_bucket")
     .mapInArrow(partial(_shuffled, first=np.cumsum(first), shards=shards, seed=seed), schema)
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))
    return spark.read.schema(schema).parquet(path)
