"""Language identification with a string kernel.

The kernel of two texts counts the character n-grams of one to four letters
that both contain (a blended-spectrum presence kernel, n-grams hashed to a fixed
number of buckets), normalised by the sizes of their n-gram sets.  Texts are
described by their kernel values with a set of landmark texts (Nyström
approximation), and a one-versus-rest ridge regression on that description
scores each language.  Scoring a batch is two matrix products.

Texts are read whole, in pieces of ``PIECE`` characters whose scores are
averaged by length.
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

PIECE = 4096
# Characters scored at once: their n-gram rows fit in a processor's cache.
CHARS = 250_000
BITS = 13
LONGEST = 4
UNKNOWN = "und"


def _presence(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalised n-gram presence of each piece, the text it belongs to, and its number of letters."""
    codes, starts = lower_letters(texts)
    lengths = np.diff(starts)
    pieces = -(-lengths // PIECE)
    first = np.concatenate(([0], np.cumsum(pieces)))
    row = np.repeat(first[:-1], lengths) + (np.arange(len(codes)) - np.repeat(starts[:-1], lengths)) // PIECE
    found = np.zeros((first[-1], 1 << BITS), dtype=np.float32)
    grams, rows = character_grams(codes, row, 1, LONGEST, BITS)
    found[rows, grams] = 1
    found /= np.sqrt(found.sum(axis=1, keepdims=True))
    return found, np.repeat(np.arange(len(texts)), pieces), np.bincount(row[codes != 32], minlength=first[-1])


@dataclass
class LanguageModel:
    """Landmark texts and the ridge weights of each language; ``languages`` may be empty."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def score(self, texts: list[str]) -> np.ndarray:
        """One row per text and one column per language; texts without letters get zeros."""
        found, text, letters = _presence(texts)
        scores = (found @ self.landmarks.T) @ self.weights * letters[:, None]
        total = np.zeros((len(texts), len(self.languages)))
        np.add.at(total, text, scores)
        return total / np.maximum(1, np.bincount(text, weights=letters, minlength=len(texts)))[:, None]


def fit_language_model(docs: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang",
                       per_language: int = 300, landmarks: int = 128, ridge: float = 1e-3) -> LanguageModel:
    """Fit on at most ``per_language`` labelled texts of each language, drawn by a hash of their ids.

    Rows with a NULL id, text or language are not used.  Landmarks are taken
    from all languages alike, each from any place in its text.
    """
    known = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    known = known.where(F.col("text").isNotNull())
    rows = training_rows(known.select("id", "text"), known, "id", "lang", per_language).collect()
    rows.sort(key=lambda r: (r.id, r.lang, r.text))
    languages = sorted({r.lang for r in rows})
    if not languages:
        return LanguageModel([], np.zeros((0, 1 << BITS), np.float32), np.zeros((0, 0)))
    turn, order = {}, []
    for i, r in enumerate(rows):
        turn[r.lang] = turn.get(r.lang, 0) + 1
        order.append((turn[r.lang], i))
    chosen = [rows[i].text for _, i in sorted(order)[:landmarks]]
    marks, of, _ = _presence(chosen)
    _, first, pieces = np.unique(of, return_index=True, return_counts=True)
    marks = marks[first + np.random.default_rng(0).integers(pieces)]
    described, answers = [], []
    texts = [r.text for r in rows]
    place = np.array([languages.index(r.lang) for r in rows])
    for part in slices(texts, CHARS):
        found, text_no, _ = _presence(texts[part])
        described.append(found @ marks.T)
        answers.append(np.eye(len(languages))[place[part][text_no]])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    root = vectors / np.sqrt(np.maximum(values, 1e-6)) @ vectors.T
    features, answers = np.concatenate(described) @ root, np.concatenate(answers)
    weights = np.linalg.solve(features.T @ features + ridge * len(features) * np.eye(len(marks)), features.T @ answers)
    return LanguageModel(languages, marks, (root @ weights).astype(np.float32))


def language_of(model: LanguageModel) -> Callable[[str], Column]:
    """A column function from a text column to a struct of ``lang`` and ``score`` (0 to 1).

    ``und`` with score 0 stands for NULL texts, texts without letters, and every text if the model
    knows no language.  Ties go to the language that sorts first.
    """
    @F.pandas_udf("lang string, score double")
    def identify(text: pd.Series) -> pd.DataFrame:
        texts = [t or "" for t in text]
        lang, score = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
        for part in slices(texts, CHARS) if model.languages else ():
            known = [i for i in range(part.start, part.stop) if any(map(str.isalpha, texts[i]))]
            if known:
                scores = model.score([texts[i] for i in known])
                lang[known] = np.array(model.languages, dtype=object)[scores.argmax(axis=1)]
                score[known] = np.clip(scores.max(axis=1), 0, 1)
        return pd.DataFrame({"lang": lang, "score": score})
    return identify


def keep_identified(docs: DataFrame, model: LanguageModel, text: str = "text", least: float = 0.1) -> DataFrame:
    """``docs`` without the rows whose text has no recognisable language (``und``, or a score below ``least``)."""
    found = language_of(model)(text)
    return docs.where((found["lang"] != UNKNOWN) & (found["score"] >= least))
