"""Quality rules: word and repetition counts, and how much a text resembles trusted ones.

Resemblance is a log-likelihood ratio between two multinomials over hashed
n-grams of tokens (runs of letters and digits, or of other signs): one counted
on trusted texts, one on the whole corpus.  It is divided by the number of
n-grams, so length does not matter, and every text is judged by one threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratalake.llm.arrays import U, code_points, is_space, mixed, shingles, slices, span_hashes, word_bounds
from stratalake.llm.sampling import training_rows

BITS = 14
# Tasks that add up the counts of all others.
SUMS = 8
WINDOW = 8
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\x0c\r"
MEASURES = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
            "log_ratio double")


@lru_cache(maxsize=1)
def _alphanumeric() -> np.ndarray:
    return np.array([chr(c).isalnum() for c in range(0x110000)])


def token_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all single tokens and pairs of tokens of the lower-cased texts, and the text of each."""
    codes, starts = code_points([t.lower() for t in texts])
    kind = np.where(is_space(codes), 0, 1 + _alphanumeric()[codes])
    edges = np.flatnonzero(np.diff(kind, prepend=0, append=0))
    begin, end = edges[:-1], edges[1:]
    solid = kind[begin] > 0 if len(begin) else np.zeros(0, dtype=bool)
    begin, end = begin[solid], end[solid]
    tokens = span_hashes(codes, begin, end)
    text = np.searchsorted(starts, begin, side="right") - 1
    pairs = mixed(tokens[:-1] * U(3) + tokens[1:])
    inside = text[:-1] == text[1:]
    grams = np.concatenate((tokens, pairs[inside]))
    return (grams >> U(64 - BITS)).astype(np.int64), np.concatenate((text, text[:-1][inside]))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for all texts of a task: the counts of all buckets."""
    total = np.zeros(1 << BITS, dtype=np.int64)
    for batch in batches:
        texts = [t or "" for t in batch.column(0).to_pylist()]
        for part in slices(texts):
            total += np.bincount(token_grams(texts[part])[0], minlength=1 << BITS)
    yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["counts"])


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << BITS, dtype=np.int64)
    for batch in batches:
        for counts in batch.column(0):
            total += np.frombuffer(counts.as_py(), dtype=np.int64)
    yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["counts"])


def _gram_counts(docs: DataFrame) -> np.ndarray:
    """Counts of all n-gram buckets over a text column; ``SUMS`` rows reach the caller, however many tasks counted."""
    summed = docs.mapInArrow(_count_grams, "counts binary").repartition(SUMS).mapInArrow(_added, "counts binary")
    return sum((np.frombuffer(row.counts, dtype=np.int64) for row in summed.collect()), np.zeros(1 << BITS))


def fit_log_ratios(docs: DataFrame, trusted: DataFrame, id: str = "doc_id", text: str = "text",
                   most: int = 5000) -> np.ndarray:
    """Log ratio of each bucket's share in trusted texts to its share in all texts of ``docs``.

    ``trusted`` holds ids; up to ``most`` of their texts are read, drawn by a hash of the id.
    The corpus counts cover every document.  Without trusted texts all ratios are zero.
    """
    marks = trusted.select(F.col(id).alias("id"), F.lit(1).alias("trusted")).distinct()
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    target = _gram_counts(training_rows(texts, marks, "id", "trusted", most).select("text"))
    if not target.any():
        return np.zeros(1 << BITS, dtype=np.float32)
    corpus = _gram_counts(texts.select("text"))
    # The corpus's own shares, worth one count per bucket, smooth the smaller trusted sample.
    share = (corpus + 1) / (corpus + 1).sum()
    return np.log((target + share * len(share)) / (target.sum() + len(share)) / share).astype(np.float32)


def _measure(texts: list[str], ratios: np.ndarray) -> dict[str, np.ndarray]:
    codes, starts = code_points(texts)
    begin, end = word_bounds(codes)
    first = np.searchsorted(begin, starts)
    counts = np.diff(first)
    text = np.repeat(np.arange(len(texts)), counts)
    windows, at = shingles(span_hashes(codes, begin, end), first, WINDOW)
    own = np.repeat(np.arange(len(texts)), np.diff(at))
    place = np.arange(len(windows)) - at[own] + first[own]
    order = np.lexsort((windows, own))
    same = (windows[order][1:] == windows[order][:-1]) & (own[order][1:] == own[order][:-1])
    repeated = np.zeros(len(windows), dtype=bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    cover = np.zeros(len(begin) + 1, dtype=np.int64)
    np.add.at(cover, place[repeated], 1)
    np.add.at(cover, place[repeated] + WINDOW, -1)
    covered = np.cumsum(cover[:-1]) > 0
    symbols = np.isin(codes, [ord(c) for c in SYMBOLS])
    lines = [[line for line in t.split("\n") if line.strip(BLANKS)] for t in texts]
    grams, of = token_grams(texts)
    total = np.bincount(of, weights=ratios[grams], minlength=len(texts))
    return {"n_words": counts, "word_chars": np.bincount(text, weights=end - begin, minlength=len(texts)).astype(int),
            "n_symbols": np.add.reduceat(symbols, starts[:-1], dtype=np.int64),
            "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines]),
            "n_repeat_words": np.bincount(text[covered], minlength=len(texts)),
            "log_ratio": total / np.maximum(1, np.bincount(of, minlength=len(texts)))}


def quality_measures(ratios: np.ndarray) -> Callable[[str], Column]:
    """A column function from a text column to a struct of counts and the mean log ratio.

    ``n_words`` and ``word_chars`` count words and their characters, ``n_symbols`` the characters of
    ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that repeat an earlier line, ``n_repeat_words``
    the words in runs of eight words that the text holds twice or more.  NULL counts as an empty text,
    for which everything is zero.
    """
    @F.pandas_udf(MEASURES)
    def measure(text: pd.Series) -> pd.DataFrame:
        texts = [t or "" for t in text]
        parts = [pd.DataFrame(_measure(texts[part], ratios)) for part in slices(texts)]
        return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(_measure([""], ratios)).iloc[:0]
    return measure


def judged(docs: DataFrame, ratios: np.ndarray, text: str = "text", least: float = -0.5) -> DataFrame:
    """Add the struct ``quality``: all measures, ``base_failed`` and ``kept``.

    The base rules reject texts with fewer than 20 words, or with more than 30% of their words in
    repeated runs.  ``kept`` also needs a mean log ratio of ``least`` or more.
    """
    found = docs.withColumn("quality", quality_measures(ratios)(text))
    q = F.col("quality")
    failed = (q["n_words"] < 20) | (100 * q["n_repeat_words"] > 30 * q["n_words"])
    return found.withColumn("quality", q.withField("base_failed", failed)
                            .withField("kept", ~failed & (q["log_ratio"] >= least)))
