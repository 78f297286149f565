"""Secrets in texts: fixed patterns, and character Markov models for random strings.

Three patterns find assigned passwords and tokens, access key ids and long
hexadecimal strings.  Beyond them, every long run of key characters is scored by
two first-order Markov chains over characters, one trained on random strings and
one on ordinary words and identifiers; a run is a secret when the log-likelihood
ratio speaks clearly for chance.  So is a part of a run: a key behind a long path.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterable
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratalake.llm.sampling import training_rows

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
RUN = re.compile(r"[A-Za-z0-9+/_.=-]{20,}")
ORDINARY = re.compile(r"[A-Za-z0-9+/_.=-]{4,}")
# Length of the shortest random string.
SHORTEST = 20
KINDS = ("assign", "access", "hex", "random")
SPANS = "array<struct<kind: string, start: int, end: int>>"


def pattern_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of the fixed patterns: leftmost matches of each kind that are long enough."""
    spans = [(m.start(), "assign", m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    spans += [(m.start(), "access", m.end()) for m in ACCESS.finditer(text)]
    return spans + [(m.start(), "hex", m.end()) for m in HEX.finditer(text)]


def _blanked(text: str, spans: list[tuple[int, str, int]]) -> str:
    """``text`` with spaces in place of the spans."""
    parts, done = [], 0
    for start, _, end in sorted(spans):
        start, end = max(start, done), max(end, done)
        parts += [text[done:start], " " * (end - start)]
        done = end
    return "".join([*parts, text[done:]])


def random_strings(count: int, seed: int = 42) -> list[str]:
    """Made-up secrets to train on: random strings of 20 to 60 letters, digits and base64 characters."""
    draw = np.random.default_rng(seed)
    sets = [np.array(list(s)) for s in (ALPHABET[:62], ALPHABET[:64], ALPHABET[26:62], ALPHABET[:26] + ALPHABET[52:62])]
    return ["".join(draw.choice(sets[i % len(sets)], draw.integers(20, 61))) for i in range(count)]


class SecretModel:
    """Log-likelihood ratio of random against ordinary strings, per pair of characters."""

    def __init__(self, samples: Iterable[tuple[str, bool]], least: float = 0.8) -> None:
        """``samples`` are strings labelled True for random ones; ``least`` is the mean ratio per pair of a secret."""
        self.least = least
        self.place = np.full(128, len(ALPHABET))
        self.place[[ord(c) for c in ALPHABET]] = np.arange(len(ALPHABET))
        counts = np.zeros((2, len(ALPHABET) + 1, len(ALPHABET) + 1))
        for text, is_random in samples:
            np.add.at(counts[int(is_random)], self._pairs(text), 1)
        # Characters seldom or never seen in a context fall back on their share over all contexts.
        share = counts.sum(axis=1, keepdims=True) + 0.5
        share /= share.sum(axis=2, keepdims=True)
        chains = np.log((counts + 5 * share) / (counts.sum(axis=2, keepdims=True) + 5))
        self.ratio = chains[1] - chains[0]

    def _pairs(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        at = self.place[np.frombuffer(text.encode("ascii"), dtype=np.uint8)]
        return at[:-1], at[1:]

    def random_parts(self, run: str) -> list[tuple[int, int]]:
        """Random stretches of ``SHORTEST`` characters, joined where they overlap; the whole run if no stretch speaks against it."""
        ratios, width = self.ratio[self._pairs(run)], SHORTEST - 1
        sums = np.concatenate(([0], np.cumsum(ratios)))
        means = (sums[width:] - sums[:-width]) / width
        if ratios.mean() >= self.least and means.min() >= 0:
            return [(0, len(run))]
        begin = np.flatnonzero(means >= self.least)
        if not len(begin):
            return []
        apart = np.flatnonzero(np.diff(begin) > SHORTEST)
        parts = zip(begin[np.append(0, apart + 1)].tolist(), (begin[np.append(apart, len(begin) - 1)] + width).tolist())
        # At both ends, ordinary characters are left out.
        return [(first + int(sums[first:first + width].argmin()), last - width + 2 + int(sums[last - width + 1:last + 1].argmax()))
                for first, last in parts]

    def spans(self, text: str) -> list[tuple[int, str, int]]:
        """Pattern spans, and random runs that none of them covers whole, by start and then kind.

        Where a run as a whole is not random, what patterns leave of it is scored by itself.
        """
        known = sorted(pattern_spans(text))
        starts, reach = [start for start, _, _ in known], list(accumulate((end for _, _, end in known), max))
        rest, spans = _blanked(text, known), list(known)
        for m in RUN.finditer(text):
            before = bisect_right(starts, m.start())
            if before and reach[before - 1] >= m.end():
                continue
            found = self.random_parts(m.group())
            if found == [(0, m.end() - m.start())]:
                spans.append((m.start(), "random", m.end()))
                continue
            for part in RUN.finditer(rest, *m.span()):
                spans += [(part.start() + start, "random", part.start() + end) for start, end in self.random_parts(part.group())]
        return sorted(spans, key=lambda s: (s[0], KINDS.index(s[1])))


def fit_secret_model(docs: DataFrame, id: str = "doc_id", text: str = "text", sample: int = 2000) -> SecretModel:
    """Train on the ordinary strings of up to ``sample`` documents, drawn by a hash of their ids, and random ones.

    Strings inside a pattern's match are not ordinary.  Without documents, ordinary strings are unknown,
    all ratios stay near zero and only patterns match.
    """
    known = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).where(F.col("text").isNotNull())
    rows = training_rows(known, known.withColumn("part", F.lit(0)), "id", "part", sample).collect()
    samples = []
    for row in rows:
        samples += [(m.group(), False) for m in ORDINARY.finditer(_blanked(row.text, pattern_spans(row.text)))]
    return SecretModel(samples + [(s, True) for s in random_strings(4000 if samples else 0)])


def secret_spans(model: SecretModel) -> Callable[[str], Column]:
    """A column function from a text column to its secrets (kind, start, end) in code points, end exclusive.

    Spans are ordered by start and then kind; NULL and empty texts have none.
    """
    @F.pandas_udf(SPANS)
    def find(text: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": kind, "start": start, "end": end} for start, kind, end in model.spans(t or "")]
                          for t in text], dtype=object)
    return find


def mask_secrets(model: SecretModel, mask: str = "[secret]") -> Callable[[str], Column]:
    """A column function that replaces every secret, or run of overlapping secrets, by ``mask``; NULL stays NULL."""
    @F.pandas_udf("string")
    def hide(text: pd.Series) -> pd.Series:
        return pd.Series([t and _masked(t, model.spans(t), mask) for t in text], dtype=object)
    return hide


def _masked(text: str, spans: list[tuple[int, str, int]], mask: str) -> str:
    parts, done = [], 0
    for start, _, end in spans:
        if start >= done:
            parts += [text[done:start], mask]
        done = max(done, end)
    return "".join([*parts, text[done:]])
