"""Benchmark passages in documents, by SimHash windows and exact confirmation.

Only DataFrame functions are used.  Texts are compared as lower-cased sequences
of words (runs of letters and digits), in shingles of five words.

1. Where a document and an item share a shingle, a window as long as the item is
   laid over the document in the item's position.  Every window that can be
   similar enough has such a shingle.
2. Windows and items get 64-bit SimHash fingerprints.  Fingerprints are cut into
   one block more than the number of bits that may differ, so two fingerprints
   within that radius agree in at least one block.  Blocks serve as join keys,
   together with the item that a window was laid for.
3. Pairs within the radius are confirmed by their weighted shingle similarity:
   common occurrences divided by all occurrences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratalake.llm.storage import stored

WORDS = 5
SIMILARITY = 0.8
# At a similarity of 0.8 about 10 of 64 bits differ, with a standard deviation below 3.
RADIUS = 19
# Item shingles up to this number are sent to every task; more are joined by a shuffle.
BROADCAST_SHINGLES = 1_000_000


def words_of(text: str) -> Column:
    """Lower-cased runs of letters and digits; empty for NULL."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def word_grams(words: str, width: int) -> Column:
    """Hashes of all runs of ``width`` words of an array column, in order."""
    shifted = F.arrays_zip(*[F.slice(words, k, F.size(words)) for k in range(1, width + 1)])
    runs = F.slice(shifted, 1, F.greatest(F.size(words) - (width - 1), F.lit(0)))
    return F.transform(runs, lambda run: F.xxhash64(run))


def _shingles(words: str) -> Column:
    """Shingles of a window or item; a sequence shorter than a shingle is its own only one."""
    return F.when(F.size(words) < WORDS, F.array(F.xxhash64(words))).otherwise(word_grams(words, WORDS))


def simhash(hashes: str) -> Column:
    """64-bit fingerprint whose bits are the majority of the bits of all hashes in an array column."""
    def majority(bits: Column, place: Column) -> Column:
        ones = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, place).cast("int"))
        return bits.bitwiseOR(F.when(2 * ones > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("bigint"), place))
                              .otherwise(F.lit(0).cast("bigint")))
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("bigint"), majority)


def _block_keys(fingerprint: str) -> Column:
    """(block number, bits of the block) for ``RADIUS + 1`` blocks."""
    edges = [round(k * 64 / (RADIUS + 1)) for k in range(RADIUS + 2)]
    return F.array(*[
        F.struct(F.lit(k).alias("block"),
                 F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << (high - low)) - 1)).alias("bits"))
        for k, (low, high) in enumerate(zip(edges[:-1], edges[1:], strict=True))])


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text",
                       item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Documents that hold a benchmark item, or a passage that nearly equals one.

    Returns one row per document and item: ``id``, ``item``, ``first_word`` (from
    0) and ``n_words`` of the most similar passage, and its ``similarity``.
    Items and documents without words match nothing; rows without an id are not
    reported.  Items that repeat an id are searched one by one.
    """
    items = (benchmark.select(F.col(item).alias("item"), words_of(item_text).alias("words"))
             .where((F.size("words") > 0) & F.col("item").isNotNull()).distinct())
    items = stored(items.withColumn("n", F.size("words")).withColumn("shingles", _shingles("words"))
                   .withColumn("print", simhash("shingles")).withColumn("key", F.xxhash64("item", "words")), "items")
    texts = docs.select(F.col(id).alias("id"), words_of(text).alias("words")).where(F.col("id").isNotNull())

    marks = stored(items.select("key", "n", F.least("n", F.lit(WORDS)).alias("width"),
                                F.posexplode("shingles").alias("offset", "shingle")).distinct(), "item-shingles")
    few = marks.count() <= BROADCAST_SHINGLES
    windows = None
    for width in sorted(r.width for r in marks.select("width").distinct().collect()):
        own = marks.where(F.col("width") == width).drop("width")
        # The outer form keeps the optimizer from computing the shingles a second time, in a filter for empty arrays.
        places = texts.select("id", F.size("words").alias("size"),
                              F.posexplode_outer(word_grams("words", width)).alias("place", "shingle"))
        found = places.join(F.broadcast(own) if few else own, "shingle").select(
            "id", F.greatest(F.lit(0), F.least(F.col("place") - F.col("offset"), F.col("size") - F.col("n"))).alias("start"),
            "n", "key").distinct()
        windows = found if windows is None else windows.union(found)
    if windows is None:
        windows = texts.select("id", F.lit(0).alias("start"), F.lit(0).alias("n"), F.lit(0).cast("bigint").alias("key")).where(F.lit(False))
    windows = stored(windows, "windows")

    cut = (texts.join(windows.select("id", "start", "n").distinct(), "id").select("id", "start", "n", F.slice("words", F.col("start") + 1, F.col("n")).alias("words"))
           .withColumn("shingles", _shingles("words")).withColumn("print", simhash("shingles")))
    cut = stored(cut.drop("words"), "window-shingles")
    left = (windows.join(cut.select("id", "start", "n", "print"), ["id", "start", "n"])
            .select("id", "start", "n", "key", "print", F.explode(_block_keys("print")).alias("at")))
    right = items.select("key", F.col("print").alias("item_print"), F.explode(_block_keys("print")).alias("at"))
    near = (left.join(right, ["key", "at"])
            .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
            .select("id", "start", "n", "key").distinct())

    occurrences = (near.join(cut.select("id", "start", "n", "shingles"), ["id", "start", "n"])
                   .select("id", "start", "n", "key", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
                   .groupBy("id", "start", "n", "key", "size", "shingle").agg(F.count(F.lit(1)).alias("times")))
    wanted = (items.select("key", "item", F.size("shingles").alias("item_size"), F.explode("shingles").alias("shingle"))
              .groupBy("key", "item", "item_size", "shingle").agg(F.count(F.lit(1)).alias("item_times")))
    common = (occurrences.join(wanted, ["key", "shingle"]).groupBy("id", "start", "n", "item", "key", "size", "item_size")
              .agg(F.sum(F.least("times", "item_times")).alias("common"))
              .withColumn("similarity", F.col("common") / (F.col("size") + F.col("item_size") - F.col("common"))))
    best = F.max_by(F.struct("start", "n", "similarity"), F.struct("similarity", -F.col("start"))).alias("best")
    return (common.where(F.col("similarity") >= SIMILARITY).groupBy("id", "item").agg(best)
            .select(F.col("id").alias(id), F.col("item").alias(item), F.col("best.start").alias("first_word"),
                    F.col("best.n").alias("n_words"), F.col("best.similarity").alias("similarity")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text",
                      item: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; all columns unchanged."""
    found = benchmark_passages(docs, benchmark, id, text, item, item_text)
    return docs.join(found.select(id).distinct(), id, "left_anti")
