"""Language-model scores with stupid backoff.

Every document is scored by the counts of all others.  A word scores the share of
its predecessor's occurrences that it follows.  If no other document has the
pair, the word scores its own share of all words, times a penalty.

Words, predecessors and pairs are all counted by hash:

1. Documents are dealt out to blocks of a few megabytes.  Each block counts its
   own hashes and cuts them, in order, into ranges that are the same for all blocks.
2. The counts of a range are summed over all blocks, and each block gets back the
   sums of the hashes that it sent, in the same order.
3. Each block scores its documents.

A frequent word or pair is one hash in each block, so none makes a range large.
The lists of hashes are shuffled in packed form, which takes a few bytes for each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratalake.llm.arrays import BASE, U, code_points, lower_ascii, mixed, slices, word_hashes

START = U(0x5354415254)
# The number of all words is counted under this hash.
ALL = U(0)
BLOCK_BYTES = 8_000_000
# Blocks for each range: a range holds as many hashes as so many blocks, or fewer.
BLOCKS_A_RANGE = 2


def _packed(values: np.ndarray) -> bytes:
    """The lowest bytes of all values, then the next ones, and so on: the upper ones of small values compress to nothing."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """For every word, the hashes of itself, its predecessor and both (one row each), and the index of its text.

    The first word of a text follows a start mark.
    """
    texts = [t or "" for t in texts]
    found, text = [np.zeros((3, 0), dtype=U)], [np.zeros(0, dtype=np.int64)]
    for part in slices(texts):
        codes, starts = code_points(texts[part])
        words, first = word_hashes(lower_ascii(codes), starts)
        if len(words):
            before = np.concatenate(([START], words[:-1]))
            before[first[:-1][np.diff(first) > 0]] = START
            found.append(np.stack((words, mixed(before + U(BASE)), mixed(before * U(BASE) + words))))
            text.append(part.start + np.repeat(np.arange(len(first) - 1), np.diff(first)))
    return np.concatenate(found, axis=1), np.concatenate(text)


def _block_counts(docs: pa.Table, ranges: int) -> pa.Table:
    """The hashes of a block in ascending order, with their counts, by range."""
    hashes, _ = _hashes(docs["text"].to_pylist())
    distinct, n = np.unique(hashes, return_counts=True)
    distinct, n = np.concatenate(([ALL], distinct)), np.concatenate(([hashes.shape[1]], n))
    part = ((distinct >> U(32)) * U(ranges) >> U(32)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(part, prepend=-1, append=ranges))
    spans = [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:])]
    return pa.table({
        "part": pa.array(part[cuts[:-1]]), "block": pa.array([docs["block"][0].as_py()] * len(spans), pa.int64()),
        "hashes": pa.array([_packed(np.diff(distinct[s], prepend=U(0))) for s in spans], pa.binary()),
        "n": pa.array([_packed(n[s]) for s in spans], pa.binary())})


def _range_sums(counts: pa.Table) -> pa.Table:
    """For each block, the sums over all blocks of the hashes that it has in a range."""
    hashes = [np.cumsum(_unpacked(h), dtype=U) for h in counts["hashes"].to_pylist()]
    _, same = np.unique(np.concatenate(hashes), return_inverse=True)
    sums = np.zeros(same.max() + 1, dtype=U)
    np.add.at(sums, same, np.concatenate([_unpacked(n) for n in counts["n"].to_pylist()]))
    ends = np.cumsum([len(h) for h in hashes])
    return pa.table({"block": counts["block"], "part": counts["part"],
                     "sums": pa.array([_packed(s) for s in np.split(sums[same], ends[:-1])], pa.binary())})


def _block_scores(docs: pa.Table, sums: pa.Table, backoff: float) -> pa.Table:
    """The number of words and the sum of their log scores, for each text of a block that has words."""
    hashes, text = _hashes(docs["text"].to_pylist())
    total = np.concatenate([_unpacked(s) for s in sums.sort_by("part")["sums"].to_pylist()]).astype(np.int64)
    _, place = np.unique(hashes, return_inverse=True)
    others = total[1:][place.reshape(hashes.shape)]
    for own, left in zip(hashes, others):
        _, same, n = np.unique(mixed(own + text.astype(U) * U(BASE)), return_inverse=True, return_counts=True)
        left -= n[same]
    alone, before, pair = others
    score = np.log(np.where(pair > 0, pair / np.maximum(before, 1), backoff * np.maximum(alone, 1) / max(total[0], 1)))
    n_words = np.bincount(text, minlength=docs.num_rows)
    kept = np.flatnonzero(n_words)
    return pa.table({"row": docs["row"].take(pa.array(kept)), "n_words": pa.array(n_words[kept]),
                     "sum": pa.array(np.bincount(text, score, minlength=docs.num_rows)[kept])})


def backoff_scores(docs: DataFrame, id: str = "doc_id", text: str = "text", backoff: float = 0.4) -> DataFrame:
    """Mean log score per word of every document: ``id``, ``n_words`` and ``score``; higher is more usual.

    Words are runs of characters other than ASCII white space, lower-cased in
    A-Z.  A document's own occurrences of a pair, its first word and its second
    word are subtracted from the counts; a word that no other document has
    counts as if it occurred once.  NULL and empty texts have no words and a
    NULL score.  Documents that repeat an id count as different texts with one
    common mean.
    """
    keyed = docs.select(F.col(id).cast("bigint").alias("row"), F.col(text).alias("text"))
    blocks = 1 + (keyed.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    dealt = (keyed.where("row is not null and text is not null")
             .withColumn("block", F.pmod(F.xxhash64("row", "text"), F.lit(blocks).cast("bigint"))).groupBy("block"))
    ranges = 1 + blocks // BLOCKS_A_RANGE

    def counted(docs: pa.Table) -> pa.Table:
        return _block_counts(docs, ranges)

    def scored_block(docs: pa.Table, sums: pa.Table) -> pa.Table:
        return _block_scores(docs, sums, backoff)

    counts = dealt.applyInArrow(counted, "part bigint, block bigint, hashes binary, n binary")
    sums = counts.groupBy("part").applyInArrow(_range_sums, "block bigint, part bigint, sums binary")
    scored = (dealt.cogroup(sums.groupBy("block"))
              .applyInArrow(scored_block, "row bigint, n_words bigint, sum double")
              .groupBy("row").agg(F.sum("n_words").alias("n_words"), F.sum("sum").alias("sum")))
    return (keyed.select("row").join(scored, "row", "left")
            .select(F.col("row").alias(id), F.coalesce("n_words", F.lit(0)).alias("n_words"),
                    (F.col("sum") / F.col("n_words")).alias("score")))
