"""Benchmark passages in training documents: a broadcast set of test windows against every text.

Texts and test items are words of letters and digits in ASCII lower case.  An
item gives all windows of 13 consecutive words, a shorter one a single window.
Every window of every document is looked up by hash, and each hit is verified
by comparing the words themselves.  A document is contaminated when the words
inside occurring windows are at least a twentieth of its words.

The test set is broadcast in blocks of bounded size; a benchmark of several
blocks takes one pass over the documents for each.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetflow.llm.shared import keep
from fleetflow.llm.words import _LOWER, ALPHANUMERIC, Words, hash_windows, read_words

WINDOW_WORDS = 13
LEAST_SHARE = 20            # contaminated from one hit word in so many
BLOCK_BYTES = 8_000_000     # benchmark text in one broadcast
FILTER_BITS = 20


def normal_words(words: Words, row: int) -> list[bytes]:
    data = _LOWER[words.data[words.bounds[row]:words.bounds[row + 1]]].tobytes()
    at = words.bounds[row]
    low, high = words.first[row], words.first[row + 1]
    return [data[a:b] for a, b in zip((words.starts[low:high] - at).tolist(), (words.ends[low:high] - at).tolist())]


class TestWindows:
    """Windows of one block of test items, by number of words and hash."""

    def __init__(self, items: list[tuple[str | None, str | None]]):
        owners: dict[tuple[int, int], dict[tuple[bytes, ...], set]] = defaultdict(lambda: defaultdict(set))
        for words in read_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC):
            hashes, first = hash_windows(words, WINDOW_WORDS, whole_short=False)
            short = {}
            for row, count in enumerate(words.counts.tolist()):
                own = normal_words(words, row)
                if 0 < count < WINDOW_WORDS:
                    if count not in short:
                        short[count] = hash_windows(words, count, whole_short=False)
                    found, at = short[count]
                    owners[count, int(found[at[row]])][tuple(own)].add(items[words.row + row][0])
                for k, h in enumerate(hashes[first[row]:first[row + 1]].tolist()):
                    owners[WINDOW_WORDS, h][tuple(own[k:k + WINDOW_WORDS])].add(items[words.row + row][0])
        self.owners = {key: dict(windows) for key, windows in owners.items()}
        self.sizes = sorted({size for size, _ in owners})
        self.filters = {}
        for size in self.sizes:
            seen = np.zeros(1 << FILTER_BITS, dtype=bool)
            seen[np.array([h for s, h in owners if s == size], np.uint64) >> np.uint64(64 - FILTER_BITS)] = True
            self.filters[size] = seen

    def hits(self, words: Words) -> Iterator[tuple[int, int, int, set]]:
        """(row, first word, number of words, items) of each verified window."""
        lowered = None
        for size in self.sizes:
            hashes, first = hash_windows(words, size, whole_short=False)
            maybe = np.flatnonzero(self.filters[size][hashes >> np.uint64(64 - FILTER_BITS)])
            rows = np.searchsorted(first, maybe, side="right") - 1
            begins = maybe - first[rows] + words.first[rows]
            for h, row, begin in zip(hashes[maybe].tolist(), rows.tolist(), begins.tolist()):
                if windows := self.owners.get((size, h)):
                    lowered = _LOWER[words.data].tobytes() if lowered is None else lowered
                    own = tuple(lowered[a:b] for a, b in zip(words.starts[begin:begin + size].tolist(), words.ends[begin:begin + size].tolist()))
                    if own in windows:
                        yield row, begin, size, windows[own]


def scan(test, first_pass: bool, last_pass: bool):
    """Add the hits of one block of test windows to what earlier passes found."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows: TestWindows = test.value
        for batch in batches:
            counts, hit_counts, marks, items = [], [], [], []
            before = None if first_pass else (batch.column("marks").to_pylist(), batch.column("items").to_pylist())
            for words in read_words(batch.column("text"), ALPHANUMERIC):
                hit, found = np.zeros(len(words.hashes), dtype=bool), defaultdict(set)
                for row, begin, size, owners in windows.hits(words):
                    hit[begin:begin + size] = True
                    found[row] |= owners
                for row, (low, high) in enumerate(zip(words.first[:-1], words.first[1:])):
                    own = hit[low:high]
                    if before:
                        own = own | np.unpackbits(np.frombuffer(before[0][words.row + row], np.uint8), count=high - low).astype(bool)
                        found[row] |= set(before[1][words.row + row])
                    counts.append(high - low)
                    hit_counts.append(int(own.sum()))
                    marks.append(np.packbits(own).tobytes())
                    items.append(sorted(x for x in found[row] if x is not None) if row in found else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *([] if last_pass else [batch.column("text")]), pa.array(counts, pa.int64()),
                 pa.array(hit_counts, pa.int64()), pa.array(marks, pa.binary()), pa.array(items, pa.list_(pa.string()))],
                names=["row", *([] if last_pass else ["text"]), "n_words", "n_hit", "marks", "items"])

    return run


def find_contamination(documents: DataFrame, benchmark: DataFrame, carry: list[str]) -> DataFrame:
    """Benchmark words in each document's text.

    Returns per document ``row`` (struct of the carried columns), n_words, n_hit (words
    inside occurring windows), marks (one bit per word, set if hit), items (sorted ids, as
    strings, of the items with occurring windows) and contaminated.  Null and wordless texts
    have no words and are clean; wordless items never occur; items without id count for the
    hits but are not listed.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("text is not null").distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = 1 + size // BLOCK_BYTES
    frame = documents.select(F.struct(*(documents[c] for c in carry)).alias("row"), documents["text"].alias("text"))
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).collect()
        test, last = spark.sparkContext.broadcast(TestWindows([tuple(x) for x in part])), k == blocks - 1
        added = T.StructType.fromDDL("n_words long, n_hit long, marks binary, items array<string>")
        fields = [f for f in frame.schema.fields if f.name == "row" or f.name == "text" and not last]
        frame = frame.mapInArrow(scan(test, k == 0, last), T.StructType([*fields, *added.fields]))
        if not last:
            frame = keep(frame, "benchmark-hits")
    return frame.withColumn("contaminated", (F.col("n_hit") > 0) & (LEAST_SHARE * F.col("n_hit") >= F.col("n_words")))


def without_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without the contaminated ones, all columns as they were."""
    return find_contamination(documents, benchmark, documents.columns).where("not contaminated").select("row.*")
