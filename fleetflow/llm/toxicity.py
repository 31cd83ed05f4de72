"""Toxic spans and scores by a linear-chain conditional random field over words.

The chain runs over the words of a line, with two states: clean and toxic.  A
word's features are hashes of itself and of its beginnings and end, so inflected
and unseen forms of a toxic stem count too.  Words are labelled for training by
the marked documents: a feature that keeps to toxic texts labels its words.

Forward-backward gives each word's probability to be toxic.  The largest one and
their sum decide the score of the document; words above a half are the spans.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.llm.labelled import labelled_texts
from fleetflow.llm.shared import over_texts
from fleetflow.llm.words import _BASE, _BYTE_CODES, _LOWER, ALPHANUMERIC, Words, mix, read_words

BITS = 18
BEGINNINGS = (3, 4, 5, 6)
SAMPLE_PER_LABEL = 800      # most texts of each label that the model learns from
LEAST_SHARE = 0.01          # of the toxic texts that a labelling feature is found in
LEAST_PRECISION = 0.97


def word_features(words: Words) -> np.ndarray:
    """Per word: hashes of the whole word and of its first bytes."""
    n, codes = len(words.hashes), _BYTE_CODES[_LOWER]
    out = [words.hashes]
    total, power = np.zeros(n, np.uint64), np.uint64(1)
    padded = np.concatenate([words.data, np.zeros(max(BEGINNINGS), np.uint8)])
    for k in range(max(BEGINNINGS)):
        more = words.starts + k < words.ends
        total = total + np.where(more, codes[padded[words.starts + k]] * power, np.uint64(0))
        power = np.uint64((int(power) * int(_BASE)) % (1 << 64))
        if k + 1 in BEGINNINGS:
            out.append(mix(total + np.uint64(k + 1)))
    return np.column_stack([(h >> np.uint64(64 - BITS)).astype(np.int32) for h in out])


def lines(words: Words) -> np.ndarray:
    """First word of each line or text, and the number of words at the end."""
    breaks = np.cumsum(words.data == 10)
    key = (breaks[words.starts] if len(words.starts) else np.zeros(0, np.int64)) + words.rows * (len(words.data) + 1)
    return np.concatenate([np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.zeros(0, np.int64), [len(key)]])


@dataclass
class Chain:
    """Weights of the features for toxic against clean, and of the four transitions (clean, toxic) x (clean, toxic)."""

    weights: np.ndarray
    bias: float
    moves: np.ndarray

    def odds(self, features: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per word the odds of toxic: by the words up to it, of the words after it, and its own factor.

        All lines advance together, a word at a time, the longest ones first.
        """
        own = np.exp(np.clip(self.weights[features].sum(axis=1) + self.bias, -30, 30))
        lengths = np.diff(starts)
        order = np.argsort(-lengths, kind="stable")
        at, lengths = starts[:-1][order], lengths[order]
        active = len(lengths) - np.searchsorted(lengths[::-1], np.arange(lengths[0] if len(lengths) else 0), side="right")
        move = np.exp(self.moves)
        before, after = own.copy(), np.ones(len(own))
        for t in range(1, len(active)):
            i = at[:active[t]] + t
            last = before[i - 1]
            before[i] = np.clip(own[i] * (move[0, 1] + move[1, 1] * last) / (move[0, 0] + move[1, 0] * last), 1e-30, 1e30)
        ends = at + lengths - 1
        for t in range(1, len(active)):
            i = ends[:active[t]] - t
            follow = own[i + 1] * after[i + 1]
            after[i] = np.clip((move[1, 0] + move[1, 1] * follow) / (move[0, 0] + move[0, 1] * follow), 1e-30, 1e30)
        return before, after, own


def fit_chain(features: np.ndarray, starts: np.ndarray, toxic: np.ndarray, steps: int = 30, rate: float = 0.5) -> Chain:
    """Maximum likelihood of the labelled words by gradient steps with adaptive rates."""
    chain = Chain(np.zeros(1 << BITS), -2.0, np.zeros((2, 2)))
    seen, seen_moves, seen_bias = np.full(1 << BITS, 1e-2), np.full((2, 2), 1e-2), 1e-2
    inner = np.ones(len(toxic), dtype=bool)
    inner[starts[:-1]] = False
    at = np.flatnonzero(inner)
    real = np.bincount(2 * toxic[at - 1] + toxic[at], minlength=4).reshape(2, 2)
    scale = 1 / max(1, toxic.sum())
    for _ in range(steps):
        before, after, own = chain.odds(features, starts)
        odds = before * after
        miss = (toxic - odds / (1 + odds)) * scale
        step = np.bincount(features.ravel(), np.repeat(miss, features.shape[1]), minlength=1 << BITS)
        move, last, follow = np.exp(chain.moves), before[at - 1], own[at] * after[at]
        joint = np.stack([np.full(len(at), move[0, 0]), move[0, 1] * follow, move[1, 0] * last, move[1, 1] * last * follow])
        moved = (real - (joint / joint.sum(axis=0)).sum(axis=1).reshape(2, 2)) * scale
        seen += step ** 2
        seen_moves += moved ** 2
        seen_bias += miss.sum() ** 2
        chain.weights += rate * step / np.sqrt(seen)
        chain.moves += rate * moved / np.sqrt(seen_moves)
        chain.bias += rate * miss.sum() / np.sqrt(seen_bias)
    return chain


def label_words(parts: list[np.ndarray], toxic_text: np.ndarray) -> np.ndarray:
    """Per word 1 if it stands in a toxic text and one of its features keeps to such texts, else 0."""
    found = np.zeros((2, 1 << BITS))
    for k, own in enumerate(parts):
        found[toxic_text[k], np.unique(own)] += 1
    share = found / np.maximum(np.bincount(toxic_text, minlength=2), 1)[:, None]
    telling = (share[1] >= LEAST_SHARE) & (found[1] >= 3) & (share[1] >= LEAST_PRECISION * (share[0] + share[1]))
    return np.concatenate([telling[own].any(axis=1) & bool(toxic_text[k]) for k, own in enumerate(parts)]).astype(np.int64)


def evidence(toxic: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text the log odds of its most toxic word, and the logs of the expected number of toxic words and of all."""
    padded = np.concatenate([toxic, [0.0]])
    counts = np.diff(first)
    most = np.where(counts > 0, np.maximum.reduceat(padded, first[:-1]), 0)
    total = np.where(counts > 0, np.add.reduceat(padded, first[:-1]), 0)
    most = np.clip(most, 1e-6, 1 - 1e-6)
    return np.column_stack([np.log(most / (1 - most)) / 5, np.log(total + 1e-3), np.log1p(counts) / 5, np.ones(len(counts))])


def fit_score(x: np.ndarray, y: np.ndarray, steps: int = 50) -> np.ndarray:
    """Logistic regression by Newton steps, with a small penalty."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(len(w)), x.T @ (y - p) - w)
    return w


def fit(sample: list[tuple[str, int]]) -> tuple[Chain, np.ndarray]:
    """The chain, and the weights of a document's evidence."""
    texts, marked = pa.array([t for t, _ in sample], pa.string()), np.array([y for _, y in sample], np.int64)
    parts, starts, first, n = [], [], [], 0
    for words in read_words(texts, ALPHANUMERIC):
        own = word_features(words)
        parts += [own[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
        starts.append(lines(words)[:-1] + n)
        first.append(words.first[:-1] + n)
        n += len(own)
    features = np.concatenate(parts)
    bounds = np.concatenate([*starts, [n]])
    chain = fit_chain(features, bounds, label_words(parts, marked))
    before, after, _ = chain.odds(features, bounds)
    odds = before * after
    return chain, fit_score(evidence(odds / (1 + odds), np.concatenate([*first, [n]])), marked)


def score_toxicity(documents: DataFrame, labels: DataFrame, carry: list[str]) -> DataFrame:
    """Toxic words of every text and its score, by what the labelled texts outside the held-out fold teach.

    Returns ``row`` (struct of the carried columns), score (0 to 1) and spans (start and end of
    toxic words, in bytes of the UTF-8 text).  Wordless texts score as texts without toxic words;
    without labels of both kinds every score is 0.
    """
    sample = labelled_texts(documents, labels, F.col("toxic"), 2, SAMPLE_PER_LABEL)
    model = fit(sample) if len({y for _, y in sample}) == 2 else None
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> list[pa.Array]:
        if shared.value is None:
            return [pa.array(np.zeros(len(texts))), pa.array([[]] * len(texts), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]
        chain, weights = shared.value
        scores, starts, ends, counts = [], [], [], []
        for words in read_words(texts, ALPHANUMERIC):
            before, after, _ = chain.odds(word_features(words), lines(words))
            odds = before * after
            x = evidence(odds / (1 + odds), words.first)
            scores.append(1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))))
            toxic = np.flatnonzero(odds > 1)
            rows = words.rows[toxic]
            starts.append(words.starts[toxic] - words.bounds[rows])
            ends.append(words.ends[toxic] - words.bounds[rows])
            counts.append(np.bincount(rows, minlength=len(words.counts)))

        def join(parts: list[np.ndarray]) -> np.ndarray:
            return np.concatenate([np.zeros(0, np.int64), *parts])

        spans = pa.StructArray.from_arrays([pa.array(join(starts), pa.int64()), pa.array(join(ends), pa.int64())], ["start", "end"])
        return [pa.array(join(scores), pa.float64()), pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(join(counts))], pa.int32()), spans)]

    return over_texts(documents, carry, "score double, spans array<struct<start: long, end: long>>", score)
