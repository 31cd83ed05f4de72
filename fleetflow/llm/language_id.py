"""Language identification with unigram pieces, summed over all segmentations.

A text's words (runs of letters, ASCII lower case, with the space before them) can be cut into pieces of a public vocabulary in many ways.  Each language has
a probability for every piece.  A word's probability in a language is the sum over
all its segmentations, found by a forward pass over its bytes; a text's is the product
over its words.  The language with the highest posterior wins.

The piece probabilities are learned by expectation maximisation on the most frequent
words of a sample of labelled documents, both of bounded size; the vocabulary itself
stays as it is.  All texts are scored whole, each distinct word of a stretch of text once.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetflow.llm.shared import over_texts
from fleetflow.llm.words import _LOWER, Words, byte_class, mix, read_words

SAMPLE_DOCUMENTS = 2000    # labelled documents that each language learns from, drawn by a hash of their ids; all of fewer
SAMPLE_WORDS = 20_000      # and the distinct words of these, the most frequent ones
ROUNDS = 8                 # of expectation maximisation
SMOOTHING = 0.01           # added to each expected piece count
WORD_BYTES = 32            # with the leading space; longer words are scored in stretches
CELLS = 1 << 20            # numbers held at a time in forward passes

UNKNOWN = "und"

#: Words end at every ASCII character that isn't a letter.
LETTERS = byte_class("".join(chr(c) for c in range(128) if not chr(c).isalpha()))
_NOT_IN_WORDS = "[" + "".join(f"\\x{byte:02X}" for byte in np.flatnonzero(~LETTERS).tolist()) + "]+"


def read_vocabulary(path: str) -> list[bytes]:
    """The pieces of a rank file (base64 and rank per line) that can occur in lower-case words."""
    with open(path, "rb") as lines:
        pieces = [base64.b64decode(line.split()[0]) for line in lines if line.strip()]
    word = LETTERS & (_LOWER == np.arange(256))
    return [p for p in pieces if word[list(p.removeprefix(b" "))].all()]


class Pieces:
    """A trie that finds every piece in many words at once."""

    def __init__(self, pieces: list[bytes]):
        self.pieces = pieces
        steps, ends = [{}, {}], {}   # node 0 is the dead end, node 1 the root
        for number, piece in enumerate(pieces):
            node = 1
            for byte in piece:
                if byte not in steps[node]:
                    steps[node][byte] = len(steps)
                    steps.append({})
                node = steps[node][byte]
            ends[node] = number
        self.step = np.zeros((len(steps), 256), np.int32)
        for node, after in enumerate(steps):
            self.step[node, list(after.keys())] = list(after.values())
        self.piece = np.full(len(steps), -1, np.int32)
        self.piece[list(ends.keys())] = list(ends.values())

    def found_in(self, words: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(begin, end, words, pieces) of all pieces in the rows of ``words``, by begin; no word twice in one yield."""
        for begin in range(words.shape[1]):
            rows = np.flatnonzero(words[:, begin])
            node = np.ones(len(rows), np.int32)
            for end in range(begin, words.shape[1]):
                node = self.step[node, words[rows, end]]
                alive = node > 0
                rows, node = rows[alive], node[alive]
                if not len(rows):
                    break
                piece = self.piece[node]
                whole = piece >= 0
                yield begin, end + 1, rows[whole], piece[whole]


def pad_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The words as rows of bytes, with a leading space, filled up with zeros."""
    lengths = ends - starts
    place = np.arange(lengths.max(initial=0))
    inside = place < lengths[:, None]
    words = np.zeros((len(starts), 1 + len(place)), np.uint8)
    words[:, 0] = ord(" ")
    words[:, 1:][inside] = _LOWER[data[(starts[:, None] + place)[inside]]]
    return words


def forward(pieces: Pieces, words: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Log probability of each word in each language, over all its segmentations."""
    reached = np.zeros((words.shape[1] + 1, len(words), chances.shape[1]))
    reached[0] = 1
    for begin, end, rows, found in pieces.found_in(words):
        reached[end][rows] += reached[begin][rows] * chances[found]
    return np.log(reached[(words > 0).sum(axis=1), np.arange(len(words))])


def expected_counts(found: list[tuple], words: np.ndarray, weights: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """How often each piece occurs in the weighted words, over all segmentations."""
    reached, left = np.zeros((2, words.shape[1] + 1, len(words)))
    reached[0] = 1
    left[(words > 0).sum(axis=1), np.arange(len(words))] = 1
    for begin, end, rows, pieces in found:
        reached[end][rows] += reached[begin][rows] * chances[pieces]
    for begin, end, rows, pieces in reversed(found):
        left[begin][rows] += left[end][rows] * chances[pieces]
    counts, share = np.zeros(len(chances)), weights / left[0]
    for begin, end, rows, pieces in found:
        counts += np.bincount(pieces, reached[begin][rows] * chances[pieces] * left[end][rows] * share[rows], len(chances))
    return counts


@dataclass
class LanguageModel:
    """Piece probabilities (piece, language) and log priors of ``languages``."""

    languages: list[str]
    pieces: Pieces
    chances: np.ndarray
    priors: np.ndarray

    def score_rows(self, words: Words) -> np.ndarray:
        """Log probability of each row's words in each language."""
        long = WORD_BYTES - 1
        parts = np.maximum(-(-(words.ends - words.starts) // long), 1)
        number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts = np.repeat(words.starts, parts) + long * number
        ends = np.minimum(starts + long, np.repeat(words.ends, parts))
        same = np.where(number, mix(np.repeat(words.hashes, parts) + number.astype(np.uint64)), np.repeat(words.hashes, parts))
        _, first, which = np.unique(same, return_index=True, return_inverse=True)
        first_by_length = first[by_length := np.argsort(ends[first] - starts[first])]
        size = max(CELLS // (WORD_BYTES * len(self.languages)), 1)
        scores = np.empty((len(first), len(self.languages)))
        for at in range(0, len(first), size):
            some = first_by_length[at:at + size]
            scores[by_length[at:at + size]] = forward(self.pieces, pad_words(words.data, starts[some], ends[some]), self.chances)
        rows = np.repeat(words.rows, parts)
        return np.stack([np.bincount(rows, scores[which, k], len(words.counts)) for k in range(len(self.languages))], axis=1)


def sample_words(documents: DataFrame, lang: Column) -> list[tuple[str, str, int, int]]:
    """(language, word, occurrences, documents of the language) of the bounded training sample."""
    chosen = documents.select("doc_id", "text", lang.alias("lang")).where("lang is not null and text is not null")
    sizes = dict(chosen.groupBy("lang").count().collect())
    if not sizes:
        return []
    shares = F.create_map(*(F.lit(x) for name, n in sizes.items() for x in (name, int((1 << 32) * min(SAMPLE_DOCUMENTS / n, 1)))))
    drawn = chosen.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) < shares[F.col("lang")])
    text = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = (drawn.select("lang", F.explode(F.split(text, _NOT_IN_WORDS)).alias("word"))
             .where((F.col("word") != "") & (F.octet_length("word") < WORD_BYTES)).groupBy("lang", "word").agg(F.count("*").alias("n")))
    frequent = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    kept = words.withColumn("place", F.row_number().over(frequent)).where(F.col("place") <= SAMPLE_WORDS)
    return [(row.lang, row.word, row.n, sizes[row.lang]) for row in kept.collect()]


def train(documents: DataFrame, vocabulary: str, lang: str = "lang") -> LanguageModel | None:
    """Learn from ``documents`` (doc_id, text and the language column); None if none has both text and language.

    ``vocabulary`` is the path of a rank file.  Rows without text or language are left out.
    """
    sample = sorted(sample_words(documents, F.col(lang)))
    if not sample:
        return None
    encoded = [word.encode() for _, word, _, _ in sample]
    ends = np.cumsum([len(word) for word in encoded])
    words = pad_words(np.frombuffer(b"".join(encoded), np.uint8), np.r_[0, ends[:-1]], ends)
    names, language = np.unique([row[0] for row in sample], return_inverse=True)
    weights = np.array([row[2] for row in sample], float)

    every = read_vocabulary(vocabulary)
    used = {every[k] for k in np.unique(np.concatenate([found for *_, found in Pieces(every).found_in(words)])).tolist()}
    pieces = Pieces(sorted(used | {bytes([byte]) for byte in range(1, 256)}))
    chances = []
    for k in range(len(names)):
        own, weight = words[language == k], weights[language == k]
        found, chance = list(pieces.found_in(own)), np.full(len(pieces.pieces), 1 / len(pieces.pieces))
        for _ in range(ROUNDS):
            counts = expected_counts(found, own, weight, chance) + SMOOTHING
            chance = counts / counts.sum()
        chances.append(chance)
    sizes = np.array([next(row[3] for row in sample if row[0] == name) for name in names], float)
    return LanguageModel(names.tolist(), pieces, np.stack(chances, axis=1), np.log(sizes / sizes.sum()))


def identify(documents: DataFrame, carry: list[str], model: LanguageModel | None) -> DataFrame:
    """The language of each of ``documents`` (text and the carried columns).

    Returns ``row`` (struct of the carried columns), language and score, its posterior
    probability.  Texts that are null or have no letter are ``und`` with score 0, and so is
    every text without a model.
    """
    known = documents.sparkSession.sparkContext.broadcast(model)
    lettered = F.when(documents["text"].rlike(r"\p{L}"), documents["text"])

    def run(column: pa.Array) -> list[pa.Array]:
        model, languages, scores = known.value, [], []
        for words in read_words(column, LETTERS) if model else ():
            found = model.score_rows(words) + model.priors
            best = found.argmax(axis=1)
            chance = 1 / np.exp(found - found.max(axis=1, keepdims=True)).sum(axis=1)
            empty = words.counts == 0
            languages += [UNKNOWN if none else model.languages[k] for k, none in zip(best.tolist(), empty.tolist())]
            scores += np.where(empty, 0, chance).tolist()
        if not model:
            languages, scores = [UNKNOWN] * len(column), [0.0] * len(column)
        return [pa.array(languages, pa.string()), pa.array(scores, pa.float64())]

    return over_texts(documents, carry, "language string, score double", run, text=lettered)
