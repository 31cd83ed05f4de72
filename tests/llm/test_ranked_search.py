"""Ranked search against scoring every document, on texts made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from fleetflow.llm import ranked_search as rs

SCHEMA = "doc_id long, text string, score int, terms string"  # the last two clash with working columns


def terms_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def score_all(documents, items, k):
    bags = [(doc, Counter(terms_of(text))) for doc, text in documents]
    bags = [(doc, bag, bag.total()) for doc, bag in bags if bag]
    n_all, total = len(bags), sum(n for *_, n in bags)
    holding = Counter(term for _, bag, _ in bags for term in bag)
    queries = defaultdict(set)
    for item, text in items:
        queries[item] |= set(terms_of(text))
    out = set()
    for item, terms in queries.items():
        scored = []
        for doc, bag, n in bags:
            m = 100 - 50 + 50 * n * n_all // total
            score = sum(math.floor(1000 * math.log((2 * n_all + 2) / (2 * holding[t] + 1))) * (1000000000 * bag[t] // (1000 * bag[t] + 20 * m))
                        for t in terms if bag[t])
            if score > 0:
                scored.append((-score, doc is None, doc or 0))
        out |= {(item, rank, None if unknown else doc, -score) for rank, (score, unknown, doc) in enumerate(sorted(scored)[:k], 1)}
    return out


def made_up(seed, n):
    rng = random.Random(seed)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(5000)]
    return [(i, " ".join(rng.choice(words) for _ in range(int(rng.paretovariate(0.8)) % 400))) for i in range(n)]


@pytest.mark.parametrize("small", [False, True])
def test_search_equals_scoring_every_document(spark, monkeypatch, small):
    if small:  # many shards, blocks, windows and broadcasts
        for name, value in {"SHARD_BYTES": 20_000, "POSTINGS": 4, "WINDOW": 16, "QUERY_BYTES": 4000}.items():
            monkeypatch.setattr(rs, name, value)
    documents = made_up(1, 1500) + [(5000, None), (5001, ""), (5002, " .,! "), (5003, "É w1 É W1 é"), (None, "w1 w2 w3 rare"), (5004, "rare " * 70_000), (3, "w1 w2 w3 rare")]
    documents += [(6000 + i, "same text w7 w9") for i in range(120)]
    items = [(i, text[:200]) for i, text in made_up(2, 40)] + [(100, None), (101, ""), (102, "w7"), (102, "w9 w7"), (None, "rare É"), (103, "unheard")]
    got = rs.search(spark.createDataFrame([(*d, 1, "t") for d in documents], SCHEMA).repartition(3),
                    spark.createDataFrame(items, "item_id long, text string"), 50).collect()
    want = score_all(documents, items, 50)
    assert len(got) == len(want) and {tuple(row) for row in got} == want


def test_empty_tables(spark):
    none, some = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, "a b", 1, "t")], SCHEMA)
    for documents, items in ((none, some), (some, none)):
        assert rs.search(documents, items.withColumnRenamed("doc_id", "item_id")).count() == 0
