"""Ranked search: the best documents for each query text, by Block-Max MaxScore over posting lists.

Terms are runs of letters and digits in ASCII lower case.  A document scores, for
each distinct term of the query, the term's weight times a saturating function of
its occurrences, damped by the document's length; all in whole numbers.

1. One pass over the documents writes the index: shards of some thousand documents,
   each with posting lists for the terms that the queries use.  A shard numbers its
   documents by length and cuts its lists into packed blocks.  A block's highest
   occurrence and its first, shortest document then bound its scores closely,
   whatever the statistics of the whole corpus turn out to be.
2. The statistics are summed from the shards.
3. Each task searches its shards.  Lists whose bounds can't lift a document over the
   worst of the best so far are not essential: they add to documents found in the
   other lists only, and only where a block's bound leaves a chance is the block
   unpacked.  The best of all tasks are merged.

Queries are broadcast in blocks of bounded text size, each with an index of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetflow.llm.shared import keep, map_rows
from fleetflow.llm.words import ALPHANUMERIC, Words, read_words

BEST = 50
SHARD_BYTES = 1 << 25        # text in one shard
POSTINGS = 128               # in one packed block
WINDOW = 4096                # documents compared between two updates of the threshold
QUERY_BYTES = 1_000_000      # query text in one broadcast
NO_ID = np.iinfo(np.int64).max

SHARD_FIELDS = ("documents long, tokens long, terms array<long>, frequencies array<long>, ids binary, lengths binary, "
                "first_blocks binary, first_documents binary, most binary, offsets binary, postings binary")


def pack(documents: np.ndarray, counts: np.ndarray) -> bytes:
    """Gaps between documents and occurrences, each in as few bytes as the block needs."""
    gaps = np.diff(documents, prepend=documents[0])
    parts = [part.astype(np.min_scalar_type(part.max())) for part in (gaps, counts)]
    return bytes(part.itemsize for part in parts) + b"".join(part.tobytes() for part in parts)


def unpack(block: bytes, first: int) -> tuple[np.ndarray, np.ndarray]:
    sizes = block[0], block[1]
    n = (len(block) - 2) // sum(sizes)
    gaps = np.frombuffer(block, f"u{sizes[0]}", n, 2)
    return first + np.cumsum(gaps, dtype=np.int64), np.frombuffer(block, f"u{sizes[1]}", n, 2 + n * sizes[0]).astype(np.int64)


class ShardWriter:
    """Gathers postings of documents until they make up a shard."""

    def __init__(self, vocabulary: np.ndarray):
        self.vocabulary = vocabulary
        self.clear()

    def clear(self) -> None:
        self.bytes, self.ids, self.lengths, self.keys, self.counts, self.documents = 0, [], [], [], [], 0

    def add(self, words: Words, ids: np.ndarray) -> None:
        worded = words.counts > 0
        number = self.documents + np.cumsum(worded) - 1
        at = np.searchsorted(self.vocabulary, words.hashes)
        known = np.flatnonzero(self.vocabulary[np.minimum(at, len(self.vocabulary) - 1)] == words.hashes)
        keys, counts = np.unique((at[known] << 32) | number[words.rows[known]], return_counts=True)
        self.keys.append(keys)
        self.counts.append(counts)
        self.ids.append(ids[worded])
        self.lengths.append(words.counts[worded])
        self.documents += int(worded.sum())
        self.bytes += len(words.data)

    def shard(self) -> tuple:
        """A row of SHARD_FIELDS."""
        ids, lengths, keys, counts = (np.concatenate(part) for part in (self.ids, self.lengths, self.keys, self.counts))
        by_length = np.argsort(lengths, kind="stable")
        place = np.empty(len(ids), np.int64)
        place[by_length] = np.arange(len(ids))
        keys = (keys >> 32 << 32) | place[keys & 0xFFFFFFFF]
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        terms, first, frequencies = np.unique(keys >> 32, return_index=True, return_counts=True)
        inside = np.arange(len(keys)) - np.repeat(first, frequencies)
        starts = np.flatnonzero(inside % POSTINGS == 0)
        documents, ends = keys & 0xFFFFFFFF, [*starts[1:].tolist(), len(keys)]
        blocks = [pack(documents[a:b], counts[a:b]) for a, b in zip(starts.tolist(), ends)]
        most = np.maximum.reduceat(counts, starts) if len(starts) else counts
        offsets = np.cumsum([0, *map(len, blocks)])
        return (len(ids), int(lengths.sum()), self.vocabulary[terms].view(np.int64), frequencies, ids[by_length].tobytes(),
                lengths[by_length].astype(np.int64).tobytes(), np.searchsorted(starts, [*first, len(keys)]).astype(np.int64).tobytes(),
                documents[starts].tobytes(), most.astype(np.int64).tobytes(), offsets.astype(np.int64).tobytes(), b"".join(blocks))


def build_index(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Shards (SHARD_FIELDS) of ``documents`` (doc_id, text) with posting lists for the hashed terms of ``vocabulary``."""
    schema = T.StructType.fromDDL(SHARD_FIELDS)
    known = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = ShardWriter(known.value)

        def shards() -> Iterator[pa.RecordBatch]:
            if writer.documents:
                kinds = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), *[pa.binary()] * 7)
                yield pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(writer.shard(), kinds)], names=schema.names)
            writer.clear()

        for batch in batches:
            ids = batch.column("doc_id").fill_null(NO_ID).to_numpy()
            for words in read_words(batch.column("text"), ALPHANUMERIC):
                writer.add(words, ids[words.row:words.row + len(words.counts)])
                if writer.bytes >= SHARD_BYTES:
                    yield from shards()
        yield from shards()

    return keep(documents.select(documents["doc_id"].cast("long"), documents["text"]).mapInArrow(run, schema), "search-index")


class Shard:
    """One shard under the statistics of the whole corpus."""

    def __init__(self, row: tuple, documents: int, tokens: int):
        _, _, terms, _, *arrays, self.postings = row
        self.ids, lengths, self.first_blocks, self.first, most, self.offsets = (np.frombuffer(a, np.int64) for a in arrays)
        self.terms = {term: k for k, term in enumerate(terms)}
        self.damping = 20 * (50 + 50 * lengths * documents // tokens)
        self.bounds = self.impact(most, self.first)
        self.unpacked: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def impact(self, counts: np.ndarray, documents: np.ndarray) -> np.ndarray:
        return 1_000_000_000 * counts // (1000 * counts + self.damping[documents])

    def block(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and impacts of a block, unpacked when first needed."""
        if k not in self.unpacked:
            documents, counts = unpack(self.postings[self.offsets[k]:self.offsets[k + 1]], int(self.first[k]))
            self.unpacked[k] = documents, self.impact(counts, documents)
        return self.unpacked[k]

    def search(self, query: dict[int, int], best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best ids and scores of those in ``best`` and of this shard, for a query's terms and weights."""
        lists = []
        for term, weight in query.items():
            if (at := self.terms.get(term)) is not None and weight > 0:
                low, high = self.first_blocks[at:at + 2].tolist()
                lists.append((weight * int(self.bounds[low:high].max()), weight, low, high))
        lists.sort()
        reach = np.cumsum([0, *(bound for bound, *_ in lists)])  # what the lists before each one can add at most
        for start in range(0, len(self.ids), WINDOW):
            least = int(best[1][-1]) if len(best[1]) == k else 1
            essential = max(int(np.searchsorted(reach, least)) - 1, 0)
            scores, found = np.zeros(WINDOW, np.int64), np.zeros(WINDOW, dtype=bool)
            for _, weight, low, high in lists[essential:]:
                a = max(int(np.searchsorted(self.first[low:high], start, side="right")) - 1, 0)
                b = int(np.searchsorted(self.first[low:high], start + WINDOW))
                for documents, impacts in map(self.block, range(low + a, low + b)):
                    own = slice(*np.searchsorted(documents, (start, start + WINDOW)))
                    scores[documents[own] - start] += weight * impacts[own]
                    found[documents[own] - start] = True
            near = np.flatnonzero(found) + start
            scores = scores[near - start]
            for at in range(essential - 1, -1, -1):
                _, weight, low, high = lists[at]
                block = low + np.maximum(np.searchsorted(self.first[low:high], near, side="right") - 1, 0)
                hopeful = scores + weight * self.bounds[block] + reach[at] >= least
                near, scores, block = near[hopeful], scores[hopeful], block[hopeful]
                for one in np.unique(block).tolist():
                    documents, impacts = self.block(one)
                    mine = np.flatnonzero(block == one)
                    place = np.minimum(np.searchsorted(documents, near[mine]), len(documents) - 1)
                    scores[mine] += np.where(documents[place] == near[mine], weight * impacts[place], 0)
            good = scores >= least
            if good.any():
                ids, scores = np.concatenate([best[0], self.ids[near[good]]]), np.concatenate([best[1], scores[good]])
                order = np.lexsort((ids, -scores))[:k]
                best = ids[order], scores[order]
        return best


def search_index(index: DataFrame, queries: dict[object, np.ndarray], item_type: T.DataType, k: int) -> DataFrame:
    """Per query its ``k`` best documents: item_id, rank, doc_id and score."""
    size = index.agg(F.sum("documents"), F.sum("tokens")).first()
    pairs = index.select(F.explode(F.arrays_zip("terms", "frequencies")).alias("t")).groupBy("t.terms").agg(F.sum("t.frequencies"))
    weights = {term: math.floor(1000 * math.log((2 * size[0] + 2) / (2 * n + 1))) for term, n in pairs.collect()}  # terms of the queries only
    weighted = index.sparkSession.sparkContext.broadcast(
        [(item, {term: weights[term] for term in terms.view(np.int64).tolist() if term in weights}) for item, terms in queries.items()])

    def run(shards: Iterator[tuple]) -> Iterator[tuple]:
        nothing = np.empty(0, np.int64)
        best = [(nothing, nothing)] * len(weighted.value)
        for row in shards:
            shard = Shard(row, *size)
            best = [shard.search(query, found, k) for (_, query), found in zip(weighted.value, best)]
        for (item, _), (ids, scores) in zip(weighted.value, best):
            yield from ((item, None if doc == NO_ID else doc, score) for doc, score in zip(ids.tolist(), scores.tolist()))

    found = map_rows(index, run, f"item_id {item_type.simpleString()}, doc_id long, score long")
    first = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def query_terms(items: list[tuple[object, str]]) -> dict[object, np.ndarray]:
    """The distinct hashed terms of each item; texts with the same id make up one query."""
    terms: dict[object, list[np.ndarray]] = {}
    for words in read_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC):
        for row, (low, high) in enumerate(zip(words.first[:-1], words.first[1:])):
            terms.setdefault(items[words.row + row][0], []).append(words.hashes[low:high])
    return {item: np.unique(np.concatenate(parts)) for item, parts in terms.items()}


def search(documents: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` best of ``documents`` (doc_id, text) for each of ``items`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score, scores above 0 only; equal scores
    rank by doc_id, a null one last.  Null and termless texts match nothing and count for no
    statistics.  Rows with the same item_id make up one query; repeated documents are
    documents of their own.
    """
    asked = items.select("item_id", "text").where("text is not null").distinct()
    size = asked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks, found = 1 + size // QUERY_BYTES, None
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        queries = query_terms([tuple(row) for row in part])
        vocabulary = np.unique(np.concatenate([np.ones(1, np.uint64), *queries.values()]))
        best = search_index(build_index(documents, vocabulary), queries, items.schema["item_id"].dataType, k)
        found = best if found is None else found.union(best)
    return found
