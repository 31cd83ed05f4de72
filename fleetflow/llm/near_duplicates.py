"""Near-duplicate documents: banded MinHash candidates, sequential Bayesian verification, exact check.

A document's set holds its distinct five-word shingles (ASCII lower case, words
split at white space); a shorter text is one shingle, an empty one has none and
is linked with nothing.  Documents are linked when the Jaccard similarity of
their sets reaches the threshold, and each connected group keeps one document.

1. One pass over the texts gives each document the size of its set, a 64-bit
   identity of the set and a MinHash signature of one byte per hash.  Documents
   with equal sets become one node, so copies cost nothing later on.
2. Nodes that agree on a whole band of the signature meet in a bucket.  There,
   signatures are compared a batch of hashes at a time; a pair is dropped as
   soon as the posterior probability of reaching the threshold falls below the
   chosen miss probability.
3. First each node proposes its best surviving partner in each bucket.  The
   pairs that an exact comparison of the sets confirms join nodes to clusters.
   Only pairs between clusters are then still open.  The nodes with such a pair
   meet once more with their full sets, and all open pairs are compared where they
   meet.  A link joins two clusters at once, so fewer links than nodes leave a block,
   however many of its pairs are alike or nearly so.

Buckets of any size are dealt out in blocks of a bounded number of nodes, so no
group is gathered whole.  In the first step a node meets its own block only,
another one in each band, so the work grows with the number of nodes; in the
second, each pair of blocks that may hold open pairs is one task row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.llm.components import connect
from fleetflow.llm.shared import keep
from fleetflow.llm.words import hash_windows, read_words

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 85
BANDS = 20
BAND_ROWS = 6
EXTRA_HASHES = 40        # used for verification only
BATCH = 40               # hashes compared between two posterior tests
MISS_PROBABILITY = 1e-4  # per posterior test, for a pair that does reach the threshold
BLOCK = 1024             # nodes of one bucket block
SPANNING_BLOCK = 256     # the same while clusters are formed, where blocks aren't paired

HASHES = BANDS * BAND_ROWS + EXTRA_HASHES


def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: size and identity of its shingle set, and its MinHash signature."""
    rng = np.random.default_rng(5)
    factors = rng.integers(1, 1 << 32, HASHES, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
    shifts = rng.integers(0, 1 << 32, HASHES, dtype=np.uint64).astype(np.uint32)
    for batch in batches:
        sizes, nodes, marks = [], [], []
        for words in read_words(batch.column("text")):
            shingles, first = hash_windows(words, SHINGLE_WORDS, whole_short=True)
            for low, high in zip(first[:-1], first[1:]):
                own = distinct(shingles[low:high])
                sizes.append(len(own))
                nodes.append(int(np.dot(own, own) >> np.uint64(1)) if len(own) else None)
                marks.append(min_hashes(own, factors, shifts) if len(own) else None)
        kept = [batch.column(name) for name in batch.schema.names if name != "text"]
        yield pa.RecordBatch.from_arrays(
            [*kept, pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(marks, pa.binary())],
            names=[*(name for name in batch.schema.names if name != "text"), "n_shingles", "node", "signature"])


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    values = np.sort(values)
    new = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]


def min_hashes(values: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> bytes:
    """The top-mixed low byte of the minimum of each hash function over ``values``."""
    low = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    short = (values >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 512):
        hashed = short[at:at + 512, None] * factors
        hashed += shifts
        np.minimum(low, hashed.min(axis=0), out=low)
    return ((low * np.uint32(2654435761)) >> np.uint32(24)).astype(np.uint8).tobytes()


def least_matches(threshold: float, miss: float) -> list[tuple[int, int]]:
    """After each batch of hashes, the matches below which a pair is dropped.

    With a uniform prior and m matches in n hashes, the posterior probability
    that the match rate is at least t equals P(Binomial(n + 1, t) <= m).  Two
    different minima share their byte once in 256 times.
    """
    t, out = threshold + (1 - threshold) / 256, []
    for n in range(BATCH, HASHES + 1, BATCH):
        total, m = 0.0, -1
        while total < miss:
            m += 1
            total += math.comb(n + 1, m) * t ** m * (1 - t) ** (n + 1 - m)
        out.append((n, m))
    return out


def surviving_pairs(marks: np.ndarray, labels: np.ndarray, sides: np.ndarray, across: bool,
                    needed: list[tuple[int, int]]) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """For each member, the earlier members of other clusters that pass every posterior test, and their matches."""
    for i in range(1, len(marks)):
        others = np.flatnonzero((labels[:i] != labels[i]) & (sides[:i] != sides[i] if across else True))
        matches, done = np.zeros(len(others), np.int64), 0
        for n, least in needed:
            if not len(others):
                break
            matches += (marks[others, done:n] == marks[i, done:n]).sum(axis=1)
            passed = matches >= least
            others, matches, done = others[passed], matches[passed], n
        if len(others):
            yield others, i, matches


MEET = "band long, bucket long, i long, j long"  # a bucket, and the blocks of it that are compared


def bucket_members(batch: pa.RecordBatch) -> Iterator[tuple[int, int, int, list[np.ndarray | pa.Array]]]:
    """For each row of bucket members its number, band, whether two blocks meet, and the members' fields."""
    lists = batch.column("members")
    fields = lists.flatten().flatten()
    nodes, labels, blocks = (f.to_numpy(zero_copy_only=False) for f in fields[:3])
    marks = np.frombuffer(b"".join(fields[3].to_pylist()), np.uint8).reshape(-1, HASHES)
    ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))
    for row, (low, high) in enumerate(zip(np.r_[0, ends[:-1]].tolist(), ends.tolist())):
        band, i, j = (batch.column(name)[row].as_py() for name in ("band", "i", "j"))
        yield row, band, i < j, [*(f[low:high] for f in (nodes, labels, blocks, marks)), *(f.slice(low, high - low) for f in fields[4:])]


def first_met(marks: np.ndarray, others: np.ndarray, i: int, band: int) -> np.ndarray:
    """Those of ``others`` that share no band before ``band`` with member ``i``: each pair belongs to its first bucket only."""
    same = marks[others, :BANDS * BAND_ROWS] == marks[i, :BANDS * BAND_ROWS]
    return others[same.reshape(-1, BANDS, BAND_ROWS).all(axis=2).argmax(axis=1) == band]


def best_partners(needed: list[tuple[int, int]]):
    """The best surviving partner of each bucket member."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [sorted((int(nodes[others[matches.argmax()]]), int(nodes[i])))
                     for _, _, across, (nodes, labels, blocks, marks) in bucket_members(batch)
                     for others, i, matches in surviving_pairs(marks, labels, blocks, across, needed)]
            yield pa.RecordBatch.from_arrays([pa.array([pair[k] for pair in pairs], pa.int64()) for k in (0, 1)], names=["a", "b"])

    return run


def open_members(needed: list[tuple[int, int]]):
    """The bucket members with a surviving partner in another cluster."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found, sides = [], [], []
            for row, band, across, (nodes, labels, blocks, marks) in bucket_members(batch):
                is_open = np.zeros(len(nodes), dtype=bool)
                for others, i, _ in surviving_pairs(marks, labels, blocks, across, needed):
                    others = first_met(marks, others, i, band)
                    is_open[others] = True
                    is_open[i] |= len(others) > 0
                rows += [row] * int(is_open.sum())
                found += nodes[is_open].tolist()
                sides += blocks[is_open].tolist()
            place = batch.select(["band", "bucket", "i", "j"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*place.columns, pa.array(found, pa.int64()), pa.array(sides, pa.int64())],
                                             names=[*place.schema.names, "node", "block"])

    return run


def find_links(needed: list[tuple[int, int]], percent: int):
    """Links between clusters, found by comparing the full sets of open bucket members."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for _, band, across, (nodes, labels, blocks, marks, shingles) in bucket_members(batch):
                labels, sets = labels.copy(), [s.values.to_numpy().view(np.uint64) for s in shingles]  # sorted as unsigned numbers
                for others, i, _ in surviving_pairs(marks, labels, blocks, across, needed):
                    for other in first_met(marks, others, i, band).tolist():
                        if labels[other] != labels[i] and similar(sets[other], sets[i], percent):
                            links.append((int(nodes[other]), int(nodes[i])))
                            labels[labels == labels[other]] = labels[i]
            yield pa.RecordBatch.from_arrays([pa.array([link[k] for link in links], pa.int64()) for k in (0, 1)], names=["a", "b"])

    return run


def similar(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    """Whether the Jaccard similarity of two sorted sets reaches the threshold."""
    small, large = sorted((one, other), key=len)
    if 100 * len(small) < percent * len(large):
        return False
    both = int((large[np.minimum(np.searchsorted(large, small), len(large) - 1)] == small).sum())
    return 100 * both >= percent * (len(one) + len(other) - both)


def dealt_members(nodes: DataFrame, paired: bool) -> DataFrame:
    """Nodes (node, label, signature) that share a bucket with another label, gathered in blocks.

    Without ``paired`` a node meets one block of its bucket; with it, all blocks meet each other.
    """
    keys = F.expr(f"transform(sequence(0, {BANDS - 1}), i -> struct(cast(i as long) as band, "
                  f"xxhash64(i, substring(signature, i * {BAND_ROWS} + 1, {BAND_ROWS})) as bucket))")
    members = nodes.select("node", "label", F.explode(keys).alias("k")).select("node", "label", "k.*")
    shared = (members.groupBy("band", "bucket")
              .agg(F.count("*").alias("n"), F.min("label").alias("l"), F.max("label").alias("h"))
              .where("l < h")
              .select("band", "bucket", F.ceil(F.col("n") / (BLOCK if paired else SPANNING_BLOCK)).alias("blocks")))
    placed = members.join(shared, ["band", "bucket"]).withColumn("block", F.expr("pmod(xxhash64(node, band), blocks)"))
    met = F.expr("sequence(0, blocks - 1)") if paired else F.array("block")
    dealt = placed.select("band", "bucket", "node", "block", F.explode(met).alias("other")).select(
        "band", "bucket", "node", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    return gather_members(dealt, nodes, "signature")


def gather_members(dealt: DataFrame, nodes: DataFrame, *fields: str) -> DataFrame:
    """One row per meeting of blocks, with the members' node, label, block and ``fields``."""
    return (dealt.join(nodes, "node").groupBy("band", "bucket", "i", "j")
            .agg(F.collect_list(F.struct("node", "label", "block", *fields)).alias("members")).where(F.size("members") > 1))


def shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct shingles of each text, as hashes."""
    for batch in batches:
        sets = []
        for words in read_words(batch.column("text")):
            shingles, first = hash_windows(words, SHINGLE_WORDS, whole_short=True)
            sets += [distinct(shingles[a:b]).view(np.int64) for a, b in zip(first[:-1], first[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sets, pa.list_(pa.int64()))], names=["node", "shingles"])


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets reach the threshold."""
    a, b = (sets.select(F.col("node").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    both = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(a, "a").join(b, "b")
            .where(100 * both >= percent * (F.size("set_a") + F.size("set_b") - both)).select("a", "b"))


def near_duplicates(documents: DataFrame, threshold_percent: int = THRESHOLD_PERCENT,
                    miss_probability: float = MISS_PROBABILITY) -> DataFrame:
    """Groups of near-duplicates among ``documents`` (doc_id, text, any other columns).

    Returns one row per input row: doc_id, text_key (hash of the text), n_shingles,
    component_id (the smallest doc_id of the group), kept (doc_id = component_id) and
    first_row (whether the row is the one that stands for its group; repeated rows are
    alike).  Rows without words form a group each.  A null doc_id sorts after all others
    and is never ``kept``, though its row may stand for a group.
    """
    threshold = threshold_percent / 100
    rows = keep(documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        signatures, "doc_id long, text_key long, n_shingles long, node long, signature binary"), "signatures")
    place = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "text_key")
    nodes = keep(rows.where("node is not null").groupBy("node")
                 .agg(F.min(place).alias("place"), F.first("signature").alias("signature")), "nodes")

    needed = least_matches(threshold, miss_probability)
    alone = nodes.select("node", F.col("node").alias("label"), "signature")
    near = keep(dealt_members(alone, paired=False).mapInArrow(best_partners(needed), "a long, b long").distinct(), "near-pairs")
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))

    def sets_of(wanted: DataFrame) -> DataFrame:
        """The shingle sets of the nodes in ``wanted``."""
        found = nodes.join(wanted.distinct(), "node").select("node", "place.doc_id", "place.text_key")
        return keep(texts.join(found, texts.doc_id.eqNullSafe(found.doc_id) & (texts.text_key == found.text_key), "inner")
                    .select("node", "text").mapInArrow(shingle_sets, "node long, shingles array<long>")
                    .dropDuplicates(["node"]), "shingle-sets")

    partners = near.select(F.col("a").alias("node")).union(near.select("b"))
    clusters = connect(keep(confirm(near, sets_of(partners), threshold_percent), "first-links"))

    # All nodes take part: one without a partner so far may have met only a part of its buckets.
    labelled = keep(nodes.join(clusters, "node", "left").select("node", F.coalesce("cluster", "node").alias("label"), "signature"), "labelled-nodes")
    still_open = keep(dealt_members(labelled, paired=True).mapInArrow(open_members(needed), f"{MEET}, node long, block long"), "open-members")
    with_sets = labelled.join(sets_of(still_open.select("node")), "node")
    more = keep(gather_members(still_open, with_sets, "signature", "shingles").mapInArrow(find_links(needed, threshold_percent), "a long, b long"), "links-between-clusters")
    groups = connect(clusters.select(F.col("node").alias("a"), F.col("cluster").alias("b")).union(more))

    placed = nodes.join(groups, "node", "left").select("node", F.coalesce("cluster", "node").alias("cluster"), "place")
    leaders = placed.groupBy("cluster").agg(F.min("place").alias("leader"))
    leader_of = placed.join(leaders, "cluster").select("node", "leader")
    leads = F.col("doc_id").eqNullSafe(F.col("leader.doc_id")) & (F.col("text_key") == F.col("leader.text_key"))
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("leader.doc_id"))
    return rows.join(leader_of, "node", "left").select(
        "doc_id", "text_key", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"),
        (F.col("node").isNull() | leads).alias("first_row"))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each group of near-duplicates, all columns as they were."""
    first = near_duplicates(documents).where("first_row").select(
        F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key")).distinct()
    keyed = documents.withColumn("_text", F.xxhash64("text"))
    kept = keyed.join(first, keyed.doc_id.eqNullSafe(F.col("_doc")) & (keyed["_text"] == F.col("_key")), "inner")
    return kept.dropDuplicates(["_doc", "_key"]).select(*(keyed[c] for c in documents.columns))
