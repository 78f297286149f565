"""Vectorised views of a batch of texts: code points, words and their hashes.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  Hashes have 64 bits; equal inputs give equal
hashes in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

U = np.uint64
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def slices(texts: list[str], chars: int = 2_000_000) -> Iterator[slice]:
    """Row ranges of about ``chars`` characters, which bound the memory of the arrays below.

    A longer text gets a range of its own.
    """
    start = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > chars:
            yield slice(start, i)
            start, held = i, 0
        held += len(text) + 1
    if start < len(texts):
        yield slice(start, len(texts))


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts, each text followed by a line feed, and the start of each text.

    The array of starts has one entry more than there are texts: the total length.
    """
    joined = "\n".join([*texts, ""])
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    starts = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=starts[1:])
    return codes, starts


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def is_space(codes: np.ndarray) -> np.ndarray:
    return (codes == 32) | ((codes >= 9) & (codes <= 13))


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of every run of true values."""
    padded = np.concatenate(([False], inside, [False]))
    edges = np.flatnonzero(padded[1:] != padded[:-1])
    return edges[::2], edges[1::2]


def word_bounds(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of every word."""
    return runs(~is_space(codes))


def lower_ascii(codes: np.ndarray) -> np.ndarray:
    """The code points with A-Z as a-z; other letters stay."""
    return codes + np.uint32(32) * ((codes >= 65) & (codes <= 90)).astype(np.uint32)


@lru_cache(maxsize=4)
def powers(n: int, base: int) -> np.ndarray:
    factors = np.full(n, base, dtype=U)
    factors[0] = 1
    return np.cumprod(factors, dtype=U)


def span_hashes(codes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the characters of each span, wherever the span lies."""
    size = 1 << max(16, int(len(codes)).bit_length())
    terms = mixed(codes.astype(U) + U(1)) * powers(size, BASE)[:len(codes)]
    prefix = np.concatenate((np.zeros(1, dtype=U), np.cumsum(terms, dtype=U)))
    return mixed((prefix[end] - prefix[begin]) * powers(size, BASE_INVERSE)[begin])


def word_hashes(codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and the index of each text's first word (with the total appended)."""
    begin, end = word_bounds(codes)
    return span_hashes(codes, begin, end), np.searchsorted(begin, starts)


def shingles(words: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within a text, and the index of each text's first run.

    A text with fewer than ``n`` words, but at least one, has its whole sequence as its only run.
    """
    counts = np.diff(first)
    place = np.arange(len(words))
    last = np.repeat(first[1:], counts)
    value = words.copy()
    for k in range(1, n):
        at = np.flatnonzero(place + k < last)
        value[at] = mixed(value[at] * U(BASE) + words[at + k])
    keep = (place + n <= last) | (place == np.repeat(first[:-1], counts))
    runs = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    return value[keep], np.concatenate(([0], np.cumsum(runs)))


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def lower_letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Like ``code_points`` for the lower-cased texts, with a space for every character that is no letter."""
    codes, starts = code_points([t.lower() for t in texts])
    return np.where(_letters()[codes], codes, np.uint32(32)), starts


def character_grams(codes: np.ndarray, row: np.ndarray, shortest: int, longest: int,
                    bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers below ``2 ** bits`` of all n-grams of characters that lie in one row, and their rows."""
    value = mixed(codes.astype(U))
    buckets, rows = [], []
    for n in range(1, longest + 1):
        if n > 1:
            value = value[:-1] * U(BASE) + mixed(codes[n - 1:].astype(U))
        if n >= shortest:
            same = np.flatnonzero(row[:len(value)] == row[n - 1:]) if n > 1 else np.arange(len(value))
            buckets.append(((value[same] * U(0xD6E8FEB86659FD93)) >> U(64 - bits)).astype(np.int64))
            rows.append(row[same])
    return np.concatenate(buckets), np.concatenate(rows)
