"""Spelling variants: words one edit apart, grouped under the most frequent form.

1. Letters are hashed to a few symbols, which makes reduced words.
2. Every word's full neighbourhood is generated in that small alphabet: the
   reduced word itself and all that one inserted, deleted or replaced symbol makes
   of it.  Neighbours that are surely no reduced word are dropped at once, by a
   bitmap of fixed size.
3. The rest are joined to the reduced vocabulary, and the pairs found are
   verified on the original words.
4. Each word's form is its most frequent near word, if that is clearly more
   frequent.  Forms are followed to the last one.

Tables of words are joined by sorting.  Small on disk, they could be broadcast
otherwise, which takes many times their size in the driver.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratalake.llm.arrays import BASE, BASE_INVERSE, U, code_points, mixed, powers, runs, slices
from stratalake.llm.bitmaps import hash_bitmap, may_hold
from stratalake.llm.storage import stored

SYMBOLS = 12
# Runs of the letters A-Z, a-z and U+00C0 to U+00FF, the characters that UTF-8 writes with a first byte of C3.
LETTERS = re.compile("[a-zA-ZÀ-ÿ]+")
FIRST_BYTE = 0xC3
# Distinct words that a task holds before it hands on their counts.
HELD = 500_000
CRC_TABLE = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], dtype=np.uint32)


def _crc32(data: np.ndarray, begin: np.ndarray, end: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """CRC-32 of each span of bytes, continued from ``crc``."""
    out = np.empty(len(begin), dtype=np.uint32)
    state, at, left = ~crc, begin.copy(), np.arange(len(begin))
    while len(left):
        ended = at == end[left]
        if ended.any():
            out[left[ended]] = ~state[ended]
            state, at, left = state[~ended], at[~ended], left[~ended]
        state = CRC_TABLE[(state ^ data[at]) & np.uint32(255)] ^ (state >> np.uint32(8))
        at += 1
    return out


def _letter_runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The byte bounds of the runs that ``LETTERS`` finds, in lower-cased UTF-8 text."""
    first = data == FIRST_BYTE
    inside = (data >= ord("a")) & (data <= ord("z")) | first
    inside[1:] |= first[:-1]
    return runs(inside)


def _count_words(batches: Iterator[pa.RecordBatch], shortest: int, slips: int) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def counted() -> pa.RecordBatch:
        kept = {w: n for w, n in counts.items() if n > 0 and len(w) >= shortest}
        counts.clear()
        return pa.RecordBatch.from_arrays([pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())], names=["word", "n"])

    for batch in batches:
        ids, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
        for part in slices(texts):
            # In bytes, only A-Z are lower-cased.
            encoded = [t.encode("utf-8", "replace").lower() for t in texts[part]]
            joined = b"\n".join(encoded)
            words = LETTERS.findall(joined.decode())
            counts.update(words)
            if slips and words:
                data = np.frombuffer(joined, dtype=np.uint8)
                begin, end = _letter_runs(data)
                starts = np.cumsum([0] + [len(t) + 1 for t in encoded[:-1]])
                marks = np.array([zlib.crc32(f"{'' if i is None else i}:".encode()) for i in ids[part]], dtype=np.uint32)
                hashes = _crc32(data, begin, end, marks[np.searchsorted(starts, begin, side="right") - 1])
                for i in np.flatnonzero(hashes % np.uint32(slips) == 0).tolist():
                    word = words[i]
                    cut = int(hashes[i]) % len(word)
                    counts[word] -= 1
                    counts[word[:cut] + word[cut + 1:]] += 1
            if len(counts) > HELD:
                yield counted()
    yield counted()


def word_counts(docs: DataFrame, id: str = "doc_id", text: str = "text", shortest: int = 5, least: int = 3,
                slips: int = 0) -> DataFrame:
    """Words of ``shortest`` letters or more that occur ``least`` times or more: ``word`` and ``n``.

    Words are runs of Latin letters up to U+00FF, lower-cased in A-Z; NULL texts
    have none.  With ``slips``, about one occurrence in so many loses a letter, as
    a typist's slip would; which one depends on the document's id and the word.
    That gives texts with known misspellings.
    """
    counted = docs.select(id, text).mapInArrow(partial(_count_words, shortest=shortest, slips=slips), "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _reduced(words: list[str], symbols: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For all letters: their symbols' values, their places in their words, and the words; and the words' lengths."""
    codes, starts = code_points(words)
    lengths = np.diff(starts) - 1
    word = np.repeat(np.arange(len(words)), lengths)
    letters = codes[np.arange(len(word)) + word].astype(U)
    return mixed(mixed(letters) % U(symbols) + U(1)), np.arange(len(word)) - (starts[:-1] - np.arange(len(words)))[word], word, lengths


def _reduced_hashes(words: list[str], symbols: int) -> np.ndarray:
    value, place, word, lengths = _reduced(words, symbols)
    sums = np.concatenate((np.zeros(1, dtype=U), np.cumsum(value * powers(int(lengths.max(initial=0)) + 2, BASE)[place], dtype=U)))
    ends = np.cumsum(lengths)
    return mixed(sums[ends] - sums[ends - lengths])


def _neighbourhoods(words: list[str], symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the reduced words and of all their one-edit neighbours, once for each word, and the words' indexes."""
    value, place, word, lengths = _reduced(words, symbols)
    power = powers(int(lengths.max(initial=0)) + 2, BASE)
    here = power[place]
    sums = np.concatenate((np.zeros(1, dtype=U), np.cumsum(value * here, dtype=U)))
    ends = np.cumsum(lengths)
    start, total = sums[ends - lengths], sums[ends] - sums[ends - lengths]
    before = sums[:-1] - start[word]
    after = total[word] - before - value * here
    back = U(BASE_INVERSE)
    hashes, owners = [total, before + after * back], [np.arange(len(words)), word]
    for symbol in mixed(np.arange(1, symbols + 1, dtype=U)):
        # In the place of a letter, in front of it, and behind the last one.
        hashes += [before + after + symbol * here, before + symbol * here + (total[word] - before) * U(BASE),
                   total + symbol * power[lengths]]
        owners += [word, word, np.arange(len(words))]
    hashes, owners = mixed(np.concatenate(hashes)), np.concatenate(owners)
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return hashes[new], owners[new]


def _with_hashes(batches: Iterator[pa.RecordBatch], symbols: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = _reduced_hashes(batch.column(0).to_pylist(), symbols)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hashes.view(np.int64))], names=["word", "n", "reduced"])


def _with_neighbours(batches: Iterator[pa.RecordBatch], symbols: int, bitmap: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = batch.column(0).to_pylist()
        for part in slices(words, 50_000):
            hashes, owners = _neighbourhoods(words[part], symbols)
            kept = may_hold(bitmap, hashes)
            rows = batch.slice(part.start, part.stop - part.start).take(pa.array(owners[kept]))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(hashes[kept].view(np.int64))], names=["word", "n", "reduced"])


def near_words(words: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """All ordered pairs of words that one inserted, deleted or replaced letter turns into each other.

    ``words`` has distinct words in ``word`` and their counts in ``n``; the
    result has these and ``near`` and ``near_n``.
    """
    words = words.select("word", "n")
    vocabulary = stored(words.mapInArrow(partial(_with_hashes, symbols=symbols), "word string, n bigint, reduced bigint"), "reduced-words")
    bitmap = hash_bitmap(vocabulary, "reduced")
    neighbours = words.mapInArrow(partial(_with_neighbours, symbols=symbols, bitmap=bitmap), "word string, n bigint, reduced bigint")
    others = vocabulary.select("reduced", F.col("word").alias("near"), F.col("n").alias("near_n"))
    return neighbours.join(others.hint("merge"), "reduced").where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n")


def spelling_variants(words: DataFrame, times: int = 2, symbols: int = SYMBOLS) -> DataFrame:
    """The usual form of every word of a table with ``word`` and ``n``.

    Returns ``word``, ``n``, ``n_near`` (number of near words), ``form`` and
    ``form_n``, the near word that occurs most (the first in code-point order of
    equal ones) if it occurs ``times`` as often or more, and ``root``, the last
    of the forms that follow from the word, or the word itself.
    """
    words = stored(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    near = near_words(words, symbols).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    clear = -F.col("best.n") >= times * F.col("n")
    formed = stored(words.join(near.hint("merge"), "word", "left")
                    .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(clear, F.col("best.near")).alias("form"),
                            F.when(clear, -F.col("best.n")).alias("form_n")), "word-forms")
    steps = formed.where("form is not null").select("word", F.col("form").alias("root"))
    # Counts grow by ``times`` with each form, which bounds the length of a chain; each round doubles the steps taken.
    longest = math.log(max(2, words.agg(F.max("n")).first()[0] or 2), times)
    for _ in range(math.ceil(math.log2(longest + 1))):
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = stored(steps.join(further.hint("merge"), "root", "left").select("word", F.coalesce("further", "root").alias("root")), "word-roots")
    return formed.join(steps.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
