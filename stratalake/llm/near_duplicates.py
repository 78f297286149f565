"""Near-duplicate documents by MinHash bands, odd sketches and exact confirmation.

Two documents are linked when the Jaccard similarity of their word-shingle sets
reaches a threshold.  A document's group is everything reachable over links.

1. Every text becomes a MinHash signature.  Its bands are the candidate keys;
   the signature is also folded into a parity bitmap (an odd sketch), in which
   equal samples cancel out when two bitmaps are XORed.
2. Documents with the same shingle set are one class and go on as one row.
3. In every band bucket all classes are compared with one centre, drawn anew
   for each bucket and round: linear in the size of the bucket.  XOR population
   counts drop pairs that cannot be similar; the most promising pair of each
   class is confirmed on the full sets, and confirmed links merge groups.
4. Documents that then still share a bucket with another group are compared with
   everything around that group, in blocks of bounded size, so no candidate is
   given up.  Only merged groups leave a block, never its pairs.

With the default 32 bands of 5 samples, a pair at a similarity of exactly 0.8
shares a band with a probability of 0.999997, and a closer pair almost surely.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratalake.llm.arrays import U, code_points, lower_ascii, mixed, shingles, slices, word_hashes
from stratalake.llm.storage import stored
from stratalake.operators.components import connected_components

BANDS = 32
ROWS_PER_BAND = 5
SKETCH_BITS = 512
# Documents on each side of a block of the last, exhaustive comparison.
BLOCK = 500
SKETCH_SCHEMA = "id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>, odd array<bigint>"


def _shingle_sets(texts: list[str], words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text in one array, and each text's first."""
    codes, starts = code_points(texts)
    hashes, first = shingles(*word_hashes(lower_ascii(codes), starts), words)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def _signatures(hashes: np.ndarray, first: np.ndarray, samples: int) -> np.ndarray:
    """One row of MinHash samples per non-empty set; ``first`` holds the sets' first shingles."""
    factors = mixed(np.arange(1, samples + 1, dtype=U)) | U(1)
    rows = np.empty((len(first), samples), dtype=U)
    for k, factor in enumerate(factors):
        rows[:, k] = np.minimum.reduceat(hashes * factor, first)
    return mixed(rows + np.arange(samples, dtype=U))


def _sketch(words: int):
    samples = BANDS * ROWS_PER_BAND

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for part in slices(texts):
                hashes, first = _shingle_sets(texts[part], words)
                sizes = np.diff(first)
                full = np.flatnonzero(sizes)
                set_a, set_b = (np.zeros(len(sizes), dtype=U) for _ in range(2))
                bands = odd = np.empty((0, 1), dtype=U)
                if len(full):
                    at = first[full]
                    set_a[full] = np.add.reduceat(mixed(hashes), at)
                    set_b[full] = np.add.reduceat(mixed(hashes ^ U(0x5BD1E995)), at)
                    rows = _signatures(hashes, at, samples)
                    bands = np.zeros((len(full), BANDS), dtype=U)
                    for k in range(ROWS_PER_BAND):
                        bands = mixed(bands * U(3) + rows[:, k::ROWS_PER_BAND])
                    cell = (rows % U(SKETCH_BITS)).astype(np.int64) + SKETCH_BITS * np.arange(len(full))[:, None]
                    parity = np.bincount(cell.ravel(), minlength=SKETCH_BITS * len(full)) & 1
                    odd = np.packbits(parity.astype(np.uint8)).view(U).reshape(len(full), -1)
                lists = [pa.ListArray.from_arrays(
                    pa.array(np.concatenate(([0], np.cumsum(sizes > 0))) * x.shape[1], pa.int32()),
                    pa.array(x.ravel().view(np.int64))) for x in (bands, odd)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part.start:part.stop], pa.array(sizes, pa.int64()),
                     pa.array(set_a.view(np.int64)), pa.array(set_b.view(np.int64)), *lists],
                    names=["id", "n_shingles", "set_a", "set_b", "bands", "odd"])
    return run


def _confirm(words: int, similarity: float):
    """Keep the pairs of texts whose shingle sets reach the similarity, by integer arithmetic."""
    percent = round(similarity * 10_000)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column(2).to_pylist(), batch.column(3).to_pylist()
            texts = [t for pair in zip(left, right, strict=True) for t in pair]
            keep = np.zeros(len(left), dtype=bool)
            for part in slices([a + b for a, b in zip(left, right, strict=True)]):
                hashes, first = _shingle_sets(texts[2 * part.start:2 * part.stop], words)
                sizes = np.diff(first)
                pair = np.repeat(np.arange(len(sizes)) // 2, sizes)
                order = np.lexsort((hashes, pair))
                same = (hashes[order][1:] == hashes[order][:-1]) & (pair[order][1:] == pair[order][:-1])
                common = np.bincount(pair[order][1:][same], minlength=len(sizes) // 2)
                union = sizes[::2] + sizes[1::2] - common
                keep[part] = 10_000 * common >= percent * union
            yield pa.RecordBatch.from_arrays(
                [c.filter(pa.array(keep)) for c in batch.columns[:2]], names=["a", "b"])
    return run


def _merge_block(words: int, similarity: float):
    """Groups that a block's links join: the lowest label that each label reaches inside the block."""
    percent = round(similarity * 10_000)

    def run(block: pa.Table) -> pa.Table:
        ask = np.asarray(block["query"])
        labels = np.asarray(block["label"])
        sets, sizes = [], []
        texts = block["text"].to_pylist()
        for part in slices(texts):
            hashes, first = _shingle_sets(texts[part], words)
            sets.append(hashes)
            sizes.append(np.diff(first))
        sizes = np.concatenate(sizes)
        shingle, seen = np.unique(np.concatenate(sets), return_inverse=True)
        row = np.repeat(np.arange(len(sizes)), sizes)
        frequent = np.bincount(seen, minlength=len(shingle)) > 1
        column = np.cumsum(frequent) - 1
        row, column = row[frequent[seen]], column[seen[frequent[seen]]]
        common = np.zeros((ask.sum(), (~ask).sum()), dtype=np.float32)
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        for low in range(0, int(frequent.sum()), 8192):
            at = slice(*np.searchsorted(column, (low, low + 8192)))
            present = np.zeros((len(sizes), 8192), dtype=np.float32)
            present[row[at], column[at] - low] = 1
            common += present[ask] @ present[~ask].T
        union = sizes[ask][:, None] + sizes[~ask][None, :] - common
        linked = 10_000.0 * common >= percent * union
        left, right = labels[ask].copy(), labels[~ask].copy()
        top = np.iinfo(np.int64).max
        while True:
            low_left = np.minimum(left, np.where(linked, right[None, :], top).min(axis=1, initial=top))
            low_right = np.minimum(right, np.where(linked, low_left[:, None], top).min(axis=0, initial=top))
            if (low_left == left).all() and (low_right == right).all():
                break
            left, right = low_left, low_right
        old, new = np.concatenate((labels[ask], labels[~ask])), np.concatenate((left, right))
        return pa.table({"label_a": old[old != new], "label_b": new[old != new]})
    return run


def _differing_bits(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)


def _most_differing(similarity: float) -> int:
    """The XOR population count that a pair at ``similarity`` stays below, by over five standard deviations."""
    samples = BANDS * ROWS_PER_BAND
    unequal = samples * (1 - similarity) + 5.5 * math.sqrt(samples * similarity * (1 - similarity))
    expected = SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** (2 * min(samples, unequal)))
    return math.ceil(expected + 2 * math.sqrt(expected))


def _left_over(placed: DataFrame) -> DataFrame:
    """Documents (rep, label) of buckets that hold several groups, by the bucket's largest group.

    ``query`` marks those outside that group: a missing link has one of them at one end at least.
    """
    sizes = placed.groupBy("key", "label").agg(F.count(F.lit(1)).alias("n"))
    largest = (sizes.groupBy("key").agg(F.max_by("label", F.struct("n", "label")).alias("anchor"),
                                        F.count(F.lit(1)).alias("groups")).where("groups > 1").select("key", "anchor"))
    return (placed.join(largest, "key").select("anchor", "rep", "label").distinct()
            .withColumn("query", F.col("label") != F.col("anchor")))


def _blocks(around: DataFrame) -> DataFrame:
    """Deal queries and documents around each anchor to blocks (i, j) in which every query meets every document."""
    def parts(n: Column) -> Column:
        return F.ceil(n / BLOCK).cast("int")

    sizes = around.groupBy("anchor").agg(parts(F.count_if("query")).alias("rows"),
                                         parts(F.count(F.lit(1))).alias("columns"))
    dealt = around.join(sizes, "anchor")
    drawn = F.xxhash64("rep")
    queries = dealt.where("query").select(
        "anchor", F.pmod(drawn, "rows").cast("int").alias("i"),
        F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("j"), "label", "query", "text")
    others = dealt.select(
        "anchor", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("i"),
        F.pmod(drawn, "columns").cast("int").alias("j"), "label", F.lit(False).alias("query"), "text")
    return queries.union(others)


def near_duplicate_groups(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 5,
                          similarity: float = 0.8, rounds: int = 3) -> DataFrame:
    """The group of every document: ``id``, ``n_shingles``, ``component_id`` (smallest id reachable) and ``kept``.

    Texts are lower-cased in A-Z and cut into words at ASCII white space; a
    document's set holds its distinct runs of ``words`` words, or its whole
    sequence if it is shorter.  Documents without words have an empty set and
    a group of their own.  ``kept`` marks one document of each group, the one
    whose id is the group's.  Rows that repeat an id count as one document;
    rows without an id keep a NULL component unless they copy another text.
    Other columns of ``docs`` are not read.
    """
    docs = docs.select(F.col(id).cast("bigint").alias("id"), F.col(text).alias("text"))
    sketches = stored(docs.mapInArrow(_sketch(words), SKETCH_SCHEMA), "sketches")
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = stored(sketches.where("n_shingles > 0").groupBy(*same_set).agg(F.min("id").alias("rep")), "classes")
    reps = stored(sketches.join(classes.select(F.col("rep").alias("id")).distinct(), "id", "left_semi")
                  .dropDuplicates(["id"]).select(F.col("id").alias("rep"), "bands", "odd"), "representatives")
    keys = reps.select("rep", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    members = stored(keys.join(shared, "key"), "buckets")
    candidates = members.select("rep").distinct()
    odd = stored(reps.select("rep", "odd").join(candidates, "rep"), "odd-sketches")
    texts = stored(docs.join(candidates.select(F.col("rep").alias("id")), "id", "left_semi")
                   .dropDuplicates(["id"]), "candidate-texts")

    def similar(pairs: DataFrame) -> DataFrame:
        """Pairs (a, b) that the odd sketches do not rule out, with their count of differing bits."""
        return (pairs.join(odd.toDF("a", "odd_a"), "a").join(odd.toDF("b", "odd_b"), "b")
                .select("a", "b", _differing_bits("odd_a", "odd_b").alias("bits"))
                .where(F.col("bits") <= _most_differing(similarity)))

    def confirmed(pairs: DataFrame) -> DataFrame:
        both = (pairs.select("a", "b").join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
                .select("a", "b", "text_a", "text_b"))
        return both.mapInArrow(_confirm(words, similarity), "a bigint, b bigint")

    def merged(labels: DataFrame, links: DataFrame) -> DataFrame:
        """Groups joined by links (label_a, label_b) between them."""
        roots = connected_components(links, "label_a", "label_b").toDF("label", "root")
        return stored(labels.join(roots, "label", "left").select("rep", F.coalesce("root", "label").alias("label")),
                      "groups")

    labels = candidates.withColumn("label", F.col("rep"))
    for turn in range(rounds):
        placed = members.join(labels, "rep")
        centres = (placed.groupBy("key")
                   .agg(F.min_by(F.struct("rep", "label"), F.xxhash64("rep", "key", F.lit(turn))).alias("centre"),
                        F.min("label").alias("low"), F.max("label").alias("high"))
                   .where("low < high").select("key", "centre"))
        pairs = (placed.join(centres, "key").where("label != centre.label")
                 .select(F.col("rep").alias("a"), F.col("centre.rep").alias("b")).distinct())
        best = similar(pairs).groupBy("a").agg(F.min_by("b", F.struct("bits", "b")).alias("b"))
        links = stored(confirmed(best), "links")
        labels = merged(labels, links.join(labels.toDF("a", "label_a"), "a").join(labels.toDF("b", "label_b"), "b")
                        .select("label_a", "label_b"))
    around = stored(_left_over(members.join(labels, "rep")).join(texts.toDF("rep", "text"), "rep"), "left-over")
    links = (_blocks(around).groupBy("anchor", "i", "j")
             .applyInArrow(_merge_block(words, similarity), "label_a bigint, label_b bigint"))
    labels = merged(labels, links)

    grouped = classes.join(labels, "rep", "left").select(*same_set, F.coalesce("label", "rep").alias("component"))
    return (sketches.select("id", *same_set).join(grouped, same_set, "left")
            .select(F.col("id").alias(id), "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id) == F.col("component_id"), F.lit(False))))


def drop_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 5,
                         similarity: float = 0.8) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns unchanged.

    Documents without words belong to no group and stay, as do rows without an id.
    """
    gone = near_duplicate_groups(docs, id, text, words, similarity).where(~F.col("kept") & F.col(id).isNotNull())
    return docs.join(gone.select(id), id, "left_anti")
