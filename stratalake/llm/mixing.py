"""Mixing sources to target weights by Sainte-Laguë apportionment of equal-sized word blocks.

Only DataFrame functions are used.  The texts are read once for their sizes;
everything after that works on (id, source, size) rows and small totals:

1. Targets: the mix's words are shared by weight.  A source stops at a multiple
   of its own size, and what it cannot take is shared out again by weight.
2. The mix is cut into blocks of equal word counts.  The highest quotients
   target / (2k + 1) give each source an integer number of blocks, and each of
   the source's shards (hash groups of its documents) its part of them.  Sources
   with targets under a hundred blocks share theirs among themselves, in blocks
   a tenth as large, or a hundredth and so on, down to single words.
3. A shard's words lie in a ring in seeded order of its documents.  Its blocks
   are consecutive from a seeded start, so a document is used a whole number of
   times, or partly at an end of the selection.

Sharding keeps a source with most of the documents spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratalake.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
SOURCE = ["has_source", "source"]


def apportion(parties: DataFrame, within: list[str], party: list[str], votes: str, seats: str) -> DataFrame:
    """Integer quotas (``within`` and ``party`` columns, ``quota``) that add up to ``seats`` in each group.

    ``seats`` is constant in a group.  Ties go to the smaller party columns.
    A party is offered two seats more than its exact share, rounded up.
    """
    share = F.col(votes) / F.sum(votes).over(Window.partitionBy(*within)) * F.col(seats)
    offers = (parties.where(F.col(votes) > 0).withColumn("_share", share)
              .select(*within, *party, votes, seats,
                      F.explode(F.sequence(F.lit(0).cast("bigint"), F.ceil("_share") + 1)).alias("_k"))
              .withColumn("_quotient", F.col(votes) / (2 * F.col("_k") + 1)))
    order = Window.partitionBy(*within).orderBy(F.desc("_quotient"), *party, "_k")
    return (offers.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= F.col(seats))
            .groupBy(*within, *party).agg(F.count(F.lit(1)).alias("quota")))


def source_targets(sizes: DataFrame, weights: Sequence[float] | dict, share: float, repeats: float) -> DataFrame:
    """Add each source's ``target`` words to ``sizes`` (has_source, source, source_size, shards; one row per source)."""
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.desc("has_source"), "source")) - 1
    if isinstance(weights, dict):
        weight = F.lit(0.0)
        for source, value in weights.items():
            same = ~F.col("has_source") if source is None else F.col("has_source") & (F.col("source") == source)
            weight = F.when(same, F.lit(float(value))).otherwise(weight)
    else:
        weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(place, len(weights)) + 1))
    known = (sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(repeats))
             .withColumn("usable", F.when(F.col("weight") > 0, F.col("most")).otherwise(0.0))
             .withColumn("words", F.least(F.sum("source_size").over(everything) * float(share),
                                          F.sum("usable").over(everything)))
             .withColumn("fill", F.when(F.col("weight") > 0, F.col("most") / F.col("weight"))))
    order = Window.orderBy(F.asc_nulls_last("fill"), F.desc("has_source"), "source")
    full = F.coalesce(F.sum("usable").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = known.withColumn("level", F.when(F.col("weight") > 0, (F.col("words") - full) / left))
    level = level.withColumn("common", F.max(F.when(F.col("level") <= F.col("fill"), F.col("level"))).over(everything))
    return level.select(*SOURCE, "source_size", "shards", "words", F.when(
        F.col("weight") > 0, F.least("most", F.coalesce(F.col("common") * F.col("weight"), "most"))
    ).otherwise(0.0).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] | dict = (5, 2, 1), share: float = 1.5,
                repeats: int = 2, id: str = "doc_id", text: str = "text", source: str = "source",
                blocks: int = 1000, shard_docs: int = 200_000, seed: int = 42) -> DataFrame:
    """How many words a weighted mix takes from every document.

    ``weights`` are cycled over the sources in code point order, NULL last, or
    given by source (0 for those not named).  The mix has ``share`` times the
    words of all documents, in about ``blocks`` blocks per source (finer ones
    for small targets), and no source or document gives more than ``repeats``
    times its words.  A source has a shard for every ``shard_docs`` documents;
    with many shards, its blocks are cut finer, so that a shard still has about
    a hundred.  Returns one row per row of ``docs``: ``id``, ``source``, ``size``
    (words; 0 for a NULL text), ``source_size``, ``target`` and ``taken``
    (repeats counted).  Reruns with the same ``seed`` agree.  Other columns are
    not read.
    """
    sized = stored(docs.select(
        F.col(id).alias("id"), F.col(source).isNotNull().alias("has_source"),
        F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")), "sizes")
    totals = sized.groupBy(*SOURCE).agg(F.sum("size").alias("source_size"),
                                        F.ceil(F.count(F.lit(1)) / shard_docs).alias("shards"))
    targets = source_targets(totals, weights, share, repeats)
    most = F.greatest(F.lit(1), F.ceil(F.col("words") / (blocks * F.count(F.lit(1)).over(Window.partitionBy()))))
    tenths = F.when(F.col("target") > 0, F.greatest(F.lit(0), F.ceil(F.log10(100 * most / F.col("target"))))).otherwise(0)
    alike = Window.partitionBy("block")
    targets = (targets.withColumn("block", F.greatest(F.lit(1), F.floor(most / F.pow(F.lit(10.0), tenths))).cast("bigint"))
               .withColumn("seats", F.round(F.sum("target").over(alike) / F.col("block")).cast("bigint")))
    targets = stored(targets, "targets")
    quotas = apportion(targets, ["block"], SOURCE, "target", "seats").drop("block")
    finer = F.least("block", F.ceil(100 * F.col("shards") / F.greatest("quota", F.lit(1))))
    sources = stored(targets.join(quotas, SOURCE, "left").withColumn("quota", F.coalesce("quota", F.lit(0)))
                     .withColumn("part", F.floor(F.col("block") / finer))
                     .select(*SOURCE, "source_size", "target", "shards", "part",
                             F.floor(F.col("quota") * F.col("block") / F.col("part")).alias("parts")), "source-quotas")
    sized = (sized.join(sources.select(*SOURCE, "source_size", "target", "shards"), SOURCE)
             .withColumn("shard", F.pmod(F.xxhash64("id", F.lit(seed)), "shards")))
    cells = sized.groupBy(*SOURCE, "shard").agg(F.sum("size").alias("cell_size"))
    cells = stored(cells.join(sources.select(*SOURCE, "part", "parts"), SOURCE), "shard-sizes")
    quotas = (cells.join(apportion(cells, SOURCE, ["shard"], "cell_size", "parts"), [*SOURCE, "shard"], "left")
              .select(*SOURCE, "shard", "cell_size",
                      F.least(F.coalesce("quota", F.lit(0)) * F.col("part"), repeats * F.col("cell_size")).alias("arc"),
                      F.pmod(F.xxhash64("shard", "source", F.lit(seed)), F.greatest("cell_size", F.lit(1))).alias("start")))
    before = F.sum("size").over(Window.partitionBy(*SOURCE, "shard").orderBy(F.xxhash64(F.lit(seed), "id"), "id", "size")
                                .rowsBetween(Window.unboundedPreceding, -1))
    laid = (sized.withColumn("begin", F.coalesce(before, F.lit(0))).join(quotas, [*SOURCE, "shard"]))
    # The arc goes round the ring ``rounds`` times and then covers [start, start + rest), which may pass the end.
    rounds = F.when(F.col("cell_size") > 0, F.floor(F.col("arc") / F.col("cell_size"))).otherwise(0)
    laid = laid.withColumn("rounds", rounds).withColumn("rest", F.col("arc") - F.col("rounds") * F.col("cell_size"))
    end = F.col("begin") + F.col("size")
    stop = F.col("start") + F.col("rest")
    zero = F.lit(0)
    straight = F.greatest(zero, F.least(end, stop) - F.greatest("begin", "start"))
    wrapped = F.greatest(zero, F.least(end, stop - F.col("cell_size")) - F.col("begin"))
    return laid.select(F.col("id").alias(id), F.when(F.col("has_source"), F.col("source")).alias(source), "size",
                       "source_size", "target",
                       (F.col("rounds") * F.col("size") + straight + wrapped).cast("bigint").alias("taken"))
