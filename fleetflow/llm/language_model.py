"""Interpolated modified Kneser-Ney bigram model: counted in Spark, memory-mapped by the scoring tasks.

With c(v w) the count of a pair of tokens and N(. w) the number of different
tokens seen before w,

    p(w | v) = max(c(v w) - D(c(v w)), 0) / c(v) + g(v) * p(w)
    p(w)     = max(N(. w) - D'(N(. w)), 0) / sum N(. w) + g' / (V + 1)

The three discounts of either level follow from the numbers of pairs (words)
counted once to four times.  g(v) and g' are what the discounts leave, so both
distributions add up to one, with a place for unknown words.

The model is a table of words and one of pairs, each kept as arrays sorted by
64-bit hash in files of bounded size.  Scoring tasks map the files and look up
the distinct hashes of a batch in ascending order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.llm.files import map_file, task_file, write_file
from fleetflow.llm.shared import keep, over_texts
from fleetflow.llm.words import Words, mix, read_words
from fleetflow.session import new_work_dir

START = np.uint64(2)        # word hashes are odd, so these two are free
END = np.uint64(4)
SALTS = 16                  # parts of the pairs of one word
FILE_ROWS = 1 << 22

WORD_VALUES = ("n", "before", "pairs_once", "pairs_twice", "pairs_more")


def tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each text's words and its end, those of the tokens before them, and the texts' first tokens."""
    first = words.first + np.arange(len(words.first))
    own = np.full(first[-1], END)
    own[np.arange(len(words.hashes)) + words.rows] = words.hashes
    before = np.r_[START, own[:-1]]
    before[first[:-1]] = START
    return own, before, first


def pair_hash(before: np.ndarray, own: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + own)


def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct pairs of neighbouring tokens of each batch, and how often each occurs."""
    for batch in batches:
        parts = [tokens(words)[:2] for words in read_words(batch.column("text"))]
        own, before = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, np.uint64),) * 2
        _, at, n = np.unique(pair_hash(before, own), return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(before[at].view(np.int64)), pa.array(own[at].view(np.int64)), pa.array(n, pa.int64())],
                                         names=["before", "own", "n"])


def summarise_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From pairs with their counts: what each batch adds to each word, the pairs, and the numbers of pairs counted 1 to 4 times."""
    for batch in batches:
        before, own, n = (batch.column(c).to_numpy() for c in ("before", "own", "n"))
        words, group, different = np.unique(own, return_inverse=True, return_counts=True)
        total = np.bincount(group, n, len(words)).astype(np.int64)
        times, rare = np.unique(n[n <= 4], return_counts=True)
        sizes = len(words), len(n), len(times)
        columns = (np.repeat(np.arange(3), sizes), np.r_[words, before, times], np.r_[np.zeros(len(words), np.int64), own, np.zeros(len(times), np.int64)],
                   np.r_[total, n, rare], np.r_[different, np.zeros(sizes[1] + sizes[2], np.int64)])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["kind", "a", "b", "n", "different"])


def discounts(times: dict[int, int]) -> np.ndarray:
    """What to take off counts of 0, 1, 2, and 3 or more, given how many things were counted 1 to 4 times."""
    n1, n2, n3, n4 = (times.get(k, 0) for k in (1, 2, 3, 4))
    if not (n1 and n2 and n3):
        return np.array([0, 0.5, 0.75, 0.75])
    y = n1 / (n1 + 2 * n2)
    return np.array([0, *np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0.05, 0.05, 0.05], [1, 1.95, 2.95])])


#: Smallest key of a set of array files, their path, and the type of each array.
ArrayFiles = tuple[int, str, list[str]]


def sorted_arrays(frame: DataFrame, values: tuple[str, ...], folder: str) -> list[ArrayFiles]:
    """Write ``key`` and the ``values`` (none negative) as arrays sorted by key, each value in as few bytes as its file needs."""
    fields = np.dtype([("key", np.int64), *((v, np.int64) for v in values)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size, number = [], 0, 0

        def store() -> pa.RecordBatch:
            rows = np.concatenate(parts)
            path = task_file(folder, number, "")
            types = ["int64", *(np.min_scalar_type(rows[v].max()).name for v in values)]
            for name, kind in zip(fields.names, types):
                write_file(f"{path}.{name}", [rows[name].astype(kind).tobytes()])
            return pa.RecordBatch.from_pydict({"first": pa.array([rows["key"][0]], pa.int64()), "path": pa.array([path], pa.string()),
                                               "types": pa.array([types], pa.list_(pa.string()))})

        for batch in batches:
            if batch.num_rows:
                rows = np.empty(batch.num_rows, fields)
                for name in fields.names:
                    rows[name] = batch.column(name).to_numpy()
                parts.append(rows)
                size += len(rows)
                if size >= FILE_ROWS:
                    yield store()
                    parts, size, number = [], 0, number + 1
        if parts:
            yield store()

    ordered = frame.select("key", *values).repartitionByRange("key").sortWithinPartitions("key")
    return sorted(tuple(r) for r in ordered.mapInArrow(run, "first long, path string, types array<string>").collect())  # one row per file


class SortedArrays:
    """Look-up in the files of :func:`sorted_arrays`."""

    def __init__(self, files: list[ArrayFiles], values: tuple[str, ...]):
        self.firsts = np.array([first for first, *_ in files], np.int64)
        self.parts = [{name: map_file(f"{path}.{name}", np.dtype(kind)) for name, kind in zip(("key", *values), types)} for _, path, types in files]
        self.values = values

    def find(self, keys: np.ndarray) -> np.ndarray:
        """One row of values per key, zeros for unknown ones; ``keys`` ascend."""
        out = np.zeros((len(keys), len(self.values)), np.int64)
        bounds = np.r_[np.searchsorted(keys, self.firsts), len(keys)]
        for part, low, high in zip(self.parts, bounds[:-1], bounds[1:]):
            if low < high:
                at = np.searchsorted(part["key"], keys[low:high], side="right") - 1
                known = part["key"][at] == keys[low:high]
                for k, name in enumerate(self.values):
                    out[low:high, k][known] = part[name][at[known]]
        return out


@dataclass
class Model:
    words: list[ArrayFiles]
    pairs: list[ArrayFiles]
    tokens: int                 # in all training texts
    vocabulary: int
    kinds: int                  # different pairs
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    left: float                 # weight of the uniform distribution


def train(texts: DataFrame) -> Model:
    """Count the tokens of ``texts`` (text) and write the model to the shared work folder."""
    folder = new_work_dir(texts.sparkSession, "language-model")
    counted = texts.select("text").mapInArrow(count_pairs, "before long, own long, n long")
    # A word's pairs meet in a few tasks, so that it adds few rows to the next step and no task gets all of them.
    dealt = counted.repartition("own", F.pmod("before", F.lit(SALTS))).withColumn("salt", F.pmod("before", F.lit(SALTS)))
    pairs = dealt.groupBy("own", "salt", "before").agg(F.sum("n").alias("n")).select("before", "own", "n")
    parts = keep(pairs.mapInArrow(summarise_pairs, "kind long, a long, b long, n long, different long"), "pair-counts")

    times = {r.a: r.n for r in parts.where("kind = 2").groupBy("a").agg(F.sum("n").alias("n")).collect()}
    zero = F.lit(0).cast("long")
    of_words = parts.where("kind = 0").select(F.col("a").alias("key"), "n", F.col("different").alias("before"), zero.alias("pairs_once"),
                                              zero.alias("pairs_twice"), zero.alias("pairs_more"))
    of_pairs = parts.where("kind = 1").select(F.col("a").alias("key"), zero, zero, (F.col("n") == 1).cast("long"), (F.col("n") == 2).cast("long"), (F.col("n") > 2).cast("long"))
    words = keep(of_words.union(of_pairs).groupBy("key").agg(*(F.sum(c).alias(c) for c in WORD_VALUES)), "word-counts")
    total = words.where("n > 0").agg(F.sum("n"), F.count("*"), F.sum("before"), *(F.count_if(F.col("before") == k) for k in (1, 2, 3, 4)),
                                     F.count_if(F.col("before") > 2)).first()
    tokens_, vocabulary, kinds = (x or 0 for x in total[:3])
    off = discounts(dict(zip((1, 2, 3, 4), total[3:7])))
    left = (off[1:] @ [total[3], total[4], total[7]]) / kinds if kinds else 1.0
    keys = parts.where("kind = 1").mapInArrow(pair_keys, "key long, n long")
    return Model(sorted_arrays(words, WORD_VALUES, f"{folder}/words"), sorted_arrays(keys, ("n",), f"{folder}/pairs"),
                 tokens_, vocabulary, kinds, discounts(times), off, float(left))


def pair_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        before, own = (batch.column(c).to_numpy().view(np.uint64) for c in "ab")
        yield pa.RecordBatch.from_arrays([pa.array(pair_hash(before, own).view(np.int64), pa.int64()), batch.column("n")], names=["key", "n"])


def score_texts(documents: DataFrame, carry: list[str], model: Model) -> DataFrame:
    """``row`` (struct of the carried columns), n_tokens, n_known (tokens seen in training), base_score
    (add-one unigram) and score (this model), both log10 probabilities.  A null or empty text is its end alone.
    """
    open_arrays: dict[str, SortedArrays] = {}

    def score(texts: pa.Array) -> list[pa.Array]:
        if not open_arrays:
            open_arrays.update(words=SortedArrays(model.words, WORD_VALUES), pairs=SortedArrays(model.pairs, ("n",)))
        out = []
        for words in read_words(texts, size=1 << 23):
            own, before, first = tokens(words)
            keys, at = np.unique(np.r_[own, before[first[:-1]]].view(np.int64), return_inverse=True)
            known = open_arrays["words"].find(keys)
            n, different, once, twice, more = known.T
            lower = np.maximum(different - model.word_discounts[np.minimum(different, 3)], 0) / max(1, model.kinds) + model.left / (model.vocabulary + 1)
            taken = np.stack([once, twice, more], axis=1) @ model.pair_discounts[1:]
            context = np.where(keys == int(START), model_starts(model, open_arrays), n)
            rest = np.where(context > 0, taken / np.maximum(context, 1), 1)
            w = at[:len(own)]
            v = np.r_[at[-1:], w[:-1]]
            v[first[:-1]] = at[len(own):]
            pairs, pair_at = np.unique(pair_hash(before, own).view(np.int64), return_inverse=True)
            together = open_arrays["pairs"].find(pairs)[:, 0][pair_at]
            p = np.maximum(together - model.pair_discounts[np.minimum(together, 3)], 0) / np.maximum(context[v], 1) + rest[v] * lower[w]
            base = np.log10((n + 1) / (model.tokens + model.vocabulary + 1))[w]
            out.append((np.diff(first), np.add.reduceat(n[w] > 0, first[:-1], dtype=np.int64), np.add.reduceat(base, first[:-1]), np.add.reduceat(np.log10(p), first[:-1])))
        columns = [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0)] * 4
        return [pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.float64()))]

    return over_texts(documents, carry, "n_tokens long, n_known long, base_score double, score double", score)


def model_starts(model: Model, arrays: dict[str, SortedArrays]) -> int:
    """The number of training texts: each has one start and one end."""
    return int(arrays["words"].find(np.array([END], np.uint64).view(np.int64))[0, 0])
