"""Phrases whose words belong together, by language.

Phrases of two to four words are counted exactly, if they occur often enough:

1. A phrase can only be frequent if all its word pairs are.  Pairs are counted by
   hash, and so are then the longer phrases whose pairs pass, and the words of
   these pairs.  Hash counts are never too low, so no frequent phrase is lost;
   those that pass are kept as a bitmap of fixed size.
2. Each task reads its texts in blocks.  It packs a block's phrases that pass
   into a double-array trie, walks it from all word positions at once, word by
   word, and counts the states that accept.
3. The blocks' counts are summed by phrase.  Phrases that passed by chance are
   too rare then, and dropped.

So the texts are read three times, however many phrases are frequent.

A phrase is scored at its weakest cut: how often its two parts meet, against how
often each occurs.  Parts of longer phrases that hardly occur alone are left out.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratalake.llm.arrays import BASE, U, code_points, lower_ascii, mixed, runs, slices, span_hashes
from stratalake.llm.bitmaps import hash_bitmap, may_hold
from stratalake.llm.storage import stored
from stratalake.llm.tries import DoubleArray, build_double_array

CUTS = ".,;:!?\n\x0b\x0c\r"
LONGEST = 4
# Phrases after which a block of text ends: packing their trie takes some 150 MB in a task.
TRIE_PHRASES = 400_000
# Hashes that a task holds before it counts them, and words in a block of text.
HELD = 2_000_000
# Counts are dealt out in so many parts, by the first bits of a phrase's hash.
PART_BITS = 12
# Characters that a task looks at together, and rows that it hands on together.
CHARS = 500_000
ROWS = 100_000


@lru_cache(maxsize=10_000)
def _language_hash(lang: str) -> int:
    return int.from_bytes(blake2b(lang.encode(), digest_size=8).digest())


@dataclass(frozen=True)
class Words:
    """The words of some texts: lower-cased code points, word bounds, a hash of language and word, piece and text."""

    codes: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    piece: np.ndarray
    text: np.ndarray


def _words(texts: list[str], langs: list[str]) -> Words:
    codes, starts = code_points(texts)
    codes = lower_ascii(codes)
    cut = (codes >= 10) & (codes <= 13)
    for sign in CUTS[:6]:
        cut |= codes == ord(sign)
    begin, end = runs(~(cut | (codes == 32) | (codes == 9)))
    text = np.searchsorted(starts, begin, side="right") - 1
    own = np.array([_language_hash(lang) for lang in langs], dtype=U)
    return Words(codes, begin, end, mixed(span_hashes(codes, begin, end) ^ own[text]), np.cumsum(cut)[begin], text)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, list[str]]]:
    for batch in batches:
        langs = ["und" if lang is None else lang for lang in batch.column(0).to_pylist()]
        texts = [t or "" for t in batch.column(1).to_pylist()]
        for part in slices(texts, CHARS):
            words = _words(texts[part], langs[part])
            if len(words.begin):
                yield words, langs[part]


def _phrases(words: Words, longest: int, bitmap: np.ndarray | None, known: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, first words and hashes of the phrases that may be frequent, by the bitmap for lengths up to ``known``."""
    good, value = np.ones(len(words.hash), dtype=bool), words.hash
    for n in range(2, min(longest, len(words.hash)) + 1):
        at = np.flatnonzero(good[:-1] & good[1:] & (words.piece[:1 - n] == words.piece[n - 1:]))
        hashes = mixed(value[at] * U(BASE) + words.hash[at + n - 1])
        if n <= known:
            passed = may_hold(bitmap, hashes)
            at, hashes = at[passed], hashes[passed]
        yield n, at, hashes
        good, value = np.zeros(len(good) - 1, dtype=bool), value[:-1].copy()
        good[at], value[at] = True, hashes


def _hash_counts(batches: Iterator[pa.RecordBatch], longest: int, bitmap: np.ndarray | None,
                 known: int) -> Iterator[pa.RecordBatch]:
    """Counts of phrases longer than ``known``, by the first 32 bits of their hashes.

    If pairs are known, the words of those that pass are counted too.
    """
    def counted(parts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        counter, n = np.unique(np.concatenate(parts), return_counts=True)
        for at in range(0, len(counter), ROWS):
            yield pa.RecordBatch.from_arrays([pa.array(counter[at:at + ROWS].astype(np.int64)), pa.array(n[at:at + ROWS])],
                                             names=["counter", "n"])

    held = []
    for words, _ in _parts(batches):
        for n, at, hashes in _phrases(words, longest, bitmap, known):
            if n <= known:
                hashes = words.hash[np.union1d(at, at + 1)]
            held.append((hashes >> U(32)).astype(np.uint32))
        if sum(map(len, held)) > HELD:
            yield from counted(held)
            held = []
    if held:
        yield from counted(held)


def _passing(docs: DataFrame, longest: int, least: int, bitmap: np.ndarray | None, known: int) -> np.ndarray:
    counts = docs.mapInArrow(partial(_hash_counts, longest=longest, bitmap=bitmap, known=known), "counter bigint, n bigint")
    # Tasks have summed their counters already, so they are dealt out without another sum before.
    often = counts.repartition("counter").groupBy("counter").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return hash_bitmap(often.select(F.shiftleft("counter", 32).alias("hash")), "hash")


@dataclass(frozen=True)
class PhraseTrie:
    """A trie of phrases.  A word is two labels: its number in the sorted ``hashes``, divided by ``radix``."""

    hashes: np.ndarray
    radix: int
    trie: DoubleArray


def _phrase_trie(words: np.ndarray, lengths: np.ndarray) -> PhraseTrie:
    """``words`` has the hashes of a phrase's words in each row, of which the first ``lengths`` count."""
    inside = np.arange(LONGEST) < lengths[:, None]
    hashes, number = np.unique(words[inside], return_inverse=True)
    radix = int(len(hashes) ** 0.5) + 1
    labels = np.zeros((len(words), 2 * LONGEST), dtype=np.int64)
    labels[:, ::2][inside], labels[:, 1::2][inside] = number // radix, number % radix
    return PhraseTrie(hashes, radix, build_double_array(labels, 2 * lengths, radix))


def _accepted(hashes: np.ndarray, piece: np.ndarray, phrases: PhraseTrie) -> Iterator[np.ndarray]:
    """Walk from all words at once: the numbers of the phrases found, by length."""
    number = np.minimum(np.searchsorted(phrases.hashes, hashes), len(phrases.hashes) - 1)
    known = phrases.hashes[number] == hashes
    at = np.flatnonzero(known)
    states = np.zeros(len(at), dtype=np.int32)
    for n in range(LONGEST):
        if n:
            on = np.flatnonzero(at + n < len(number))
            on = on[known[at[on] + n] & (piece[at[on]] == piece[at[on] + n])]
            at, states = at[on], states[on]
        word = number[at + n]
        alive, states = phrases.trie.step(states, word // phrases.radix)
        at, word = at[alive], word[alive]
        alive, states = phrases.trie.step(states, word % phrases.radix)
        at = at[alive]
        found = phrases.trie.accepts[states]
        yield found[found >= 0]


class _Block:
    """Words of some texts, and the different phrases among them that may be frequent."""

    def __init__(self) -> None:
        self.sizes: Counter[str] = Counter()
        self.texts: list[tuple[np.ndarray, np.ndarray]] = []
        self.seen: set[int] = set()
        self.rows: list[tuple[str, str]] = []
        self.hashes: list[np.ndarray] = []
        self.words: list[np.ndarray] = []
        self.lengths: list[np.ndarray] = []

    def add(self, words: Words, langs: list[str], bitmap: np.ndarray) -> None:
        for lang, n in zip(langs, np.bincount(words.text, minlength=len(langs)).tolist()):
            self.sizes[lang] += n
        self.texts.append((words.hash, words.piece))
        text = words.codes.tobytes().decode("utf-32-le", "surrogatepass")
        padded = np.concatenate((words.hash, np.zeros(LONGEST, dtype=U)))
        known = np.flatnonzero(may_hold(bitmap, words.hash))
        for n, at, hashes in [(1, known, words.hash[known]), *_phrases(words, LONGEST, bitmap, LONGEST)]:
            hashes, where = np.unique(hashes, return_index=True)
            new = np.array([h not in self.seen for h in hashes.tolist()], dtype=bool)
            hashes, at = hashes[new], at[where[new]]
            self.seen.update(hashes.tolist())
            self.hashes.append(hashes)
            self.words.append(padded[at[:, None] + np.arange(LONGEST)])
            self.lengths.append(np.full(len(at), n))
            bounds = [(words.begin[at + k].tolist(), words.end[at + k].tolist()) for k in range(n)]
            parts = [[text[b:e] for b, e in zip(*bound)] for bound in bounds]
            self.rows += zip([langs[i] for i in words.text[at].tolist()], map(" ".join, zip(*parts)))

    def counts(self) -> Iterator[pa.RecordBatch]:
        """The phrases and their counts, in one row for each language and part; the empty phrase has the number of all words."""
        rows = [(lang, 0, "", [n]) for lang, n in self.sizes.items()]
        if self.rows:
            phrases = _phrase_trie(np.concatenate(self.words), np.concatenate(self.lengths))
            total = np.zeros(len(self.rows), dtype=np.int64)
            for hashes, piece in self.texts:
                for found in _accepted(hashes, piece, phrases):
                    total += np.bincount(found, minlength=len(total))
            dealt = defaultdict(lambda: ([], []))
            for (lang, phrase), part, n in zip(self.rows, (np.concatenate(self.hashes) >> U(64 - PART_BITS)).tolist(), total.tolist()):
                of = dealt[lang, part]
                of[0].append(phrase)
                of[1].append(n)
            rows += [(lang, part, "\n".join(found), n) for (lang, part), (found, n) in dealt.items()]
        if rows:
            lang, part, found, n = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(part, pa.int32()), pa.array(found, pa.string()),
                                              pa.array(n, pa.list_(pa.int32()))], names=["lang", "part", "phrases", "n"])


def _count(batches: Iterator[pa.RecordBatch], bitmap: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How often phrases that may be frequent occur in each block, and each language's number of words."""
    block = _Block()
    for words, langs in _parts(batches):
        block.add(words, langs, bitmap)
        if len(block.rows) > TRIE_PHRASES or block.sizes.total() > HELD:
            yield from block.counts()
            block = _Block()
    yield from block.counts()


def phrase_counts(docs: DataFrame, least: int, text: str = "text", lang: str = "lang") -> tuple[DataFrame, DataFrame]:
    """Phrases of two to four words that occur ``least`` times or more, with their words, and each language's number of words.

    The first table has ``lang``, ``phrase``, ``length`` and ``n``, the second
    ``lang`` and ``n``.  Words are runs of characters other than spaces, tabs,
    line breaks and ``.,;:!?``, lower-cased in A-Z; phrases do not cross the
    latter two.  A phrase's words are joined by single spaces.  A NULL language
    counts as ``und``, and a NULL text as empty.
    """
    docs = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    pairs = _passing(docs, 2, least, None, 1)
    bitmap = pairs | _passing(docs, LONGEST, least, pairs, 2)
    counts = docs.mapInArrow(partial(_count, bitmap=bitmap), "lang string, part int, phrases string, n array<int>")

    def summed(part: pa.Table) -> pa.Table:
        phrases = pc.list_flatten(pc.split_pattern(part["phrases"], "\n"))
        sums = pa.table({"phrase": phrases, "n": pc.list_flatten(part["n"]).cast(pa.int64())}).group_by("phrase").aggregate([("n", "sum")])
        often = sums.filter(pc.or_(pc.greater_equal(sums["n_sum"], least), pc.equal(sums["phrase"], "")))
        return pa.table({"lang": pa.repeat(part["lang"][0], len(often)), "phrase": often["phrase"], "n": often["n_sum"]})

    found = stored(counts.groupBy("lang", "part").applyInArrow(summed, "lang string, phrase string, n bigint"), "phrase-counts")
    often = found.where("phrase != ''").select("lang", "phrase", F.size(F.split("phrase", " ")).alias("length"), "n")
    return often, found.where("phrase = ''").select("lang", "n")


def _run(words: str, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def phrase_collocations(docs: DataFrame, least: int = 30, inside: int = 80, most: int = 2000, text: str = "text",
                        lang: str = "lang") -> DataFrame:
    """The ``most`` best phrases of each language, see ``phrase_counts``.

    A phrase that occurs ``a`` times is cut in two; its parts occur ``l`` and
    ``r`` times.  Its score is two million times ``a / (l + r)``, rounded down,
    at the cut where that is least (the first of equal ones).  Phrases are left
    out if ``inside`` percent or more of their occurrences lie in one longer
    phrase.  Returns ``lang``, ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``,
    the language's number of words ``n``, and ``score``; equal scores are ranked
    by ``a``, then by phrase.
    """
    counts, sizes = phrase_counts(docs, least, text, lang)
    phrases = counts.where("length > 1").select("lang", "phrase", F.col("n").alias("a"), "length", F.split("phrase", " ").alias("words"))
    k, rest = F.col("k"), F.col("length") - F.col("k")
    cuts = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
            .select("lang", "phrase", "a", "k", _run("words", F.lit(1), k).alias("left"), _run("words", k + 1, rest).alias("right")))
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    score = F.expr("2000000 * cast(a as decimal(19, 0)) div cast(l + r as decimal(20, 0))")
    scored = (cuts.join(left.hint("merge"), ["lang", "left"]).join(right.hint("merge"), ["lang", "right"]).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    start, length = F.col("start"), F.col("part_length")
    longer = (phrases.where("length > 2").withColumn("part_length", F.explode(F.sequence(F.lit(2), F.col("length") - 1)))
              .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("length") - length + 1)))
              .groupBy("lang", _run("words", start, length).alias("phrase")).agg(F.max("a").alias("longer")))
    alone = F.col("longer").isNull() | (F.col("longer").cast("decimal(19, 0)") * 100 < F.col("a").cast("decimal(19, 0)") * inside)
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (scored.join(longer, ["lang", "phrase"], "left").where(alone).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= most).join(sizes, "lang")
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
