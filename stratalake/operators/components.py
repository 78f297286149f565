"""Connected components of ids linked in pairs or through shared attribute values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratalake.session import shared_root


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """The component of every id that occurs in a pair of different ids.

    Returns one row per id: ``node`` and ``component``, the smallest id that
    can be reached from it.  Each round replaces the pairs by large stars and
    then small stars around the lowest neighbour, so a chain of n ids needs a
    number of rounds that grows with log n, not n.  Neighbours are only ever
    reduced to their minimum, never collected.  Pairs with a NULL are ignored.
    """
    shared_root(edges.sparkSession)
    stars = (edges.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint())
    before = None
    while True:
        now = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            break
        before = now
        both = stars.union(stars.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        root = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(root, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(root))
        stars = small.distinct().checkpoint()
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def linked_groups(links: DataFrame, node: str, via: str) -> DataFrame:
    """Group ``node`` ids linked, directly or through others, by sharing a ``via`` value.

    Returns one row per node in a group of two or more: ``group_id`` (the
    smallest node id of the group) and ``group_size``.  A value shared by very
    many nodes links each of them to its smallest node only.
    """
    links = links.select(node, via).where(F.col(via).isNotNull())
    hubs = links.groupBy(via).agg(F.min(node).alias("_hub"))
    found = connected_components(links.join(hubs, via), node, "_hub")
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return found.join(sizes, "component").select(
        F.col("node").alias(node), F.col("component").alias("group_id"), F.col("group_size").cast("bigint"))
