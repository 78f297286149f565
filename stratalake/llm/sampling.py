"""Bounded training samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def training_rows(docs: DataFrame, labels: DataFrame, id: str, label: str, most: int) -> DataFrame:
    """Rows of ``docs`` for up to ``most`` ids of each ``label``, drawn by a hash of the id, with their label.

    ``labels`` has the columns ``id`` and ``label``.  A first cut by hash, at
    twice the wanted share of each label, leaves few ids to rank.  The ids drawn
    (``most`` for each label) go to the documents, which are not shuffled.  Of
    rows that repeat an id, the one that sorts first counts.
    """
    known = labels.select(id, label).where(F.col(id).isNotNull() & F.col(label).isNotNull())
    sizes = known.groupBy(label).agg(F.count(F.lit(1)).alias("_rows"))
    place = F.pmod(F.xxhash64(id), F.lit(1 << 40)) / (1 << 40)
    order = Window.partitionBy(label).orderBy(place, id)
    # One row for each label: the caller's model holds every label anyway.
    drawn = (known.join(F.broadcast(sizes), label).where(place * F.col("_rows") < 2 * most + 100)
             .withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= most).select(id, label).distinct())
    rest = F.struct(*[F.col(c) for c in docs.columns if c != id])
    return docs.join(F.broadcast(drawn), id).groupBy(id, label).agg(F.min(rest).alias("_row")).select(id, "_row.*", label)
