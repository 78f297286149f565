"""Toxicity scores from a character n-gram linear classifier with naive Bayes features.

A text is the set of its character n-grams of three to five letters, hashed to a
fixed number of buckets.  Each bucket's value is its naive Bayes log-count ratio:
how much more often toxic than other training texts contain it.  Values are
scaled to unit length per text, so long texts compare with short ones, and
weighted by a logistic regression.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratalake.llm.arrays import character_grams, lower_letters, slices
from stratalake.llm.sampling import training_rows

BITS = 18
SHORTEST, LONGEST = 3, 5
# Characters decoded at once; presence bits are kept for 16 texts at a time.
CHARS = 250_000


def _buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram buckets of each text, and where each text's begin (with the total appended)."""
    found, counts = [], []
    for part in slices(texts, CHARS):
        codes, starts = lower_letters(texts[part])
        rows = part.stop - part.start
        for low in range(0, rows, 16):
            high = min(rows, low + 16)
            own = codes[starts[low]:starts[high]]
            row = np.repeat(np.arange(high - low), np.diff(starts[low:high + 1]))
            present = np.zeros((high - low) << BITS, dtype=bool)
            grams, at = character_grams(own, row, SHORTEST, LONGEST, BITS)
            present[(at << BITS) + grams] = True
            cells = np.flatnonzero(present)
            found.append((cells & ((1 << BITS) - 1)).astype(np.int32))
            counts.append(np.bincount(cells >> BITS, minlength=high - low))
    first = np.concatenate(([0], np.cumsum(np.concatenate(counts)))) if counts else np.zeros(1, np.int64)
    return np.concatenate(found) if found else np.zeros(0, np.int32), first


def _row_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of consecutive groups, some of which may be empty."""
    return np.diff(np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))[first])


@dataclass
class ToxicityModel:
    """Log-count ratios, their regression weights and the bias."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability of each text to be toxic."""
        grams, first = _buckets(texts)
        value = self.ratios[grams]
        length = np.sqrt(_row_sums(value * value, first))
        logit = _row_sums(value * self.weights[grams], first) / np.maximum(length, 1e-9) + self.bias
        return 1 / (1 + np.exp(-logit))


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text",
                       toxic: str = "toxic", per_label: int = 1000, penalty: float = 1e-4,
                       steps: int = 80) -> ToxicityModel:
    """Fit on at most ``per_label`` texts of either label (0 and 1), drawn by a hash of their ids.

    ``labels`` has the columns ``id`` and ``toxic``.  Labels without a document,
    other labels and NULLs are not used.  With no text of one label, every text
    scores 0.5 or the known label's smoothed share.
    """
    known = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).where(F.col("text").isNotNull())
    marks = labels.select(F.col(id).alias("id"), F.col(toxic).alias("toxic")).where(F.col("toxic").isin(0, 1))
    rows = training_rows(known, marks, "id", "toxic", per_label).collect()
    rows.sort(key=lambda r: (r.id, r.toxic, r.text))
    answer = np.array([r.toxic for r in rows], dtype=np.float64)
    if answer.size == 0 or answer.min() == answer.max():
        share = (answer.sum() + 1) / (len(answer) + 2)
        nothing = np.zeros(1 << BITS, dtype=np.float32)
        return ToxicityModel(nothing, nothing, float(np.log(share / (1 - share))))
    grams, first = _buckets([r.text for r in rows])
    row = np.repeat(np.arange(len(rows)), np.diff(first))
    toxic_count, other_count = (np.bincount(grams[answer[row] == k], minlength=1 << BITS) + 1.0 for k in (1, 0))
    ratios = np.log(toxic_count / (answer.sum() + 2)) - np.log(other_count / ((1 - answer).sum() + 2))
    value = ratios[grams]
    value = value / np.maximum(np.sqrt(_row_sums(value * value, first)), 1e-9)[row]
    # Accelerated gradient descent; rows of unit length bound the curvature, which sets the step.
    weights = ahead = np.zeros(1 << BITS)
    bias, step = 0.0, 4.0
    for k in range(steps):
        error = 1 / (1 + np.exp(-_row_sums(value * ahead[grams], first) - bias)) - answer
        slope = np.bincount(grams, weights=value * error[row], minlength=1 << BITS) / len(rows) + penalty * ahead
        following = ahead - step * slope
        bias -= step / 2 * error.mean()
        weights, ahead = following, following + k / (k + 3) * (following - weights)
    return ToxicityModel(ratios.astype(np.float32), weights.astype(np.float32), float(bias))


def toxicity(model: ToxicityModel) -> Callable[[str], Column]:
    """A column function from a text column to the text's toxicity, 0 to 1.

    NULL and empty texts, and texts without three letters, get the score of the
    model's bias or of their few characters.
    """
    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        texts = [t or "" for t in text]
        parts = [model.score(texts[part]) for part in slices(texts)]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0))
    return score
