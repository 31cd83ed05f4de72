"""Graded text quality by ordinal cumulative-link regression on hashed text.

With grades 0 to K - 1, P(grade <= k) = sigmoid(threshold[k] - w . x): one weight
vector for all grades and K - 1 ordered thresholds.  The features x of a text are
square roots of relative frequencies of hashed words and of hashed sequences of
character classes, so length doesn't matter and unseen words still count by shape;
two more are the shares of words that repeat the one before and of repeated word pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.llm.labelled import labelled_texts
from fleetflow.llm.shared import over_texts
from fleetflow.llm.words import hash_windows, read_words

WORD_FEATURES = 2048
SHAPE_FEATURES = 2048
SHAPE_CHARACTERS = 5
REPEAT_FEATURES = 2
FEATURES = WORD_FEATURES + SHAPE_FEATURES + REPEAT_FEATURES
SAMPLE_PER_GRADE = 1200     # most labelled texts of each grade that the model learns from
LEAST_TAIL = 0.5

# Lower-case letters, capitals, digits and bytes above ASCII are one class each; every other character is its own.
_CLASSES = np.arange(256, dtype=np.uint32)
for _low, _high in (("a", "z"), ("A", "Z"), ("0", "9")):
    _CLASSES[ord(_low):ord(_high) + 1] = ord(_low)
_CLASSES[128:] = ord("a")


def features(texts: pa.Array) -> np.ndarray:
    """One row of hashed frequencies per text; all zero if it has no words."""
    out = np.zeros((len(texts), FEATURES), np.float32)
    for words in read_words(texts, size=1 << 19):
        word = (words.hashes >> np.uint64(40)).astype(np.int64) % WORD_FEATURES
        again = np.r_[False, words.hashes[1:] == words.hashes[:-1]]
        pairs, first_pair = hash_windows(words, 2, whole_short=False)
        classes = _CLASSES[words.data]
        shape = np.zeros(max(0, len(classes) - SHAPE_CHARACTERS + 1), np.uint32)
        for k in range(SHAPE_CHARACTERS):
            shape = shape * np.uint32(0x01000193) + classes[k:k + len(shape)]
        shape = ((shape * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int64) % SHAPE_FEATURES
        for row, n in enumerate(words.counts):
            if n:
                own = out[words.row + row]
                own[:WORD_FEATURES] = np.bincount(word[words.first[row]:words.first[row + 1]], minlength=WORD_FEATURES) / n
                part = shape[words.bounds[row]:max(words.bounds[row], words.bounds[row + 1] - SHAPE_CHARACTERS + 1)]
                own[WORD_FEATURES:-REPEAT_FEATURES] = np.bincount(part, minlength=SHAPE_FEATURES) / max(1, len(part))
                own[-2] = again[words.first[row] + 1:words.first[row + 1]].mean() if n > 1 else 0
                own_pairs = pairs[first_pair[row]:first_pair[row + 1]]
                own[-1] = 1 - len(np.unique(own_pairs)) / len(own_pairs) if n > 1 else 0
    return np.sqrt(out, out=out)


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, x: np.ndarray) -> np.ndarray:
        """P(grade > k) for every k but the last."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - (x @ self.weights)[:, None], -50, 50)))


def fit(x: np.ndarray, grades: np.ndarray, levels: int, steps: int = 300, rate: float = 0.1, decay: float = 1e-5) -> OrdinalModel:
    """Maximum likelihood by gradient steps with adaptive rates; grades weigh alike."""
    weight = np.bincount(grades, minlength=levels).astype(float)
    weight = (1 / np.maximum(weight, 1))[grades]
    weight /= weight.sum() or 1
    state = np.concatenate([np.zeros(x.shape[1]), [-1.0], np.full(levels - 2, 1.0)])  # weights, first threshold, gaps
    first, second = np.zeros_like(state), np.zeros_like(state)
    rows = np.arange(len(grades))
    for step in range(1, steps + 1):
        gaps = np.abs(state[x.shape[1] + 1:]) + 1e-3
        thresholds = state[x.shape[1]] + np.concatenate([[0], np.cumsum(gaps)])
        below = 1 / (1 + np.exp(-np.clip(thresholds - (x @ state[:x.shape[1]].astype(np.float32))[:, None], -50, 50)))
        below = np.column_stack([np.zeros(len(x)), below, np.ones(len(x))])
        slope = below * (1 - below)
        chance = np.maximum(below[rows, grades + 1] - below[rows, grades], 1e-9)
        upper, lower = weight * slope[rows, grades + 1] / chance, weight * slope[rows, grades] / chance
        by_threshold = np.array([upper[grades == k].sum() - lower[grades == k + 1].sum() for k in range(levels - 1)])
        gradient = np.concatenate([-((upper - lower).astype(np.float32) @ x) - decay * state[:x.shape[1]], [by_threshold.sum()],
                                   [by_threshold[k:].sum() * np.sign(state[x.shape[1] + k] or 1) for k in range(1, levels - 1)]])
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient ** 2
        state += rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    gaps = np.abs(state[x.shape[1] + 1:]) + 1e-3
    return OrdinalModel(state[:x.shape[1]].astype(np.float32), state[x.shape[1]] + np.concatenate([[0], np.cumsum(gaps)]))


def grade_documents(documents: DataFrame, labels: DataFrame, carry: list[str]) -> DataFrame:
    """Grade every text by a model of the labelled ones: 0 poor, 1 good but toxic, 2 good.

    Returns ``row`` (struct of the carried columns), expected_grade, tail_1 and tail_2
    (probability of at least that grade) and kept (tail_1 reaches a half).  Texts without
    words get grade 0 for certain and aren't kept.  Without labels all others are kept.
    """
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    sample = labelled_texts(documents, labels, grade, 3, SAMPLE_PER_GRADE)
    if len({g for _, g in sample}) > 1:
        model = fit(features(pa.array([t for t, _ in sample], pa.string())), np.array([g for _, g in sample]), 3)
    else:
        model = OrdinalModel(np.zeros(FEATURES, np.float32), np.array([-1.0, 0.0]))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> list[pa.Array]:
        parts = []
        for low in range(0, len(texts), 1000):
            x = features(texts.slice(low, 1000))
            parts.append(shared.value.tails(x) * x.any(axis=1)[:, None])
        tails = np.concatenate(parts) if parts else np.zeros((0, 2))
        return [pa.array(tails.sum(axis=1)), pa.array(tails[:, 0]), pa.array(tails[:, 1])]

    graded = over_texts(documents, carry, "expected_grade double, tail_1 double, tail_2 double", score)
    return graded.withColumn("kept", F.col("tail_1") >= LEAST_TAIL)


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that are kept, all columns as they were."""
    return grade_documents(documents, labels, documents.columns).where("kept").select("row.*")
