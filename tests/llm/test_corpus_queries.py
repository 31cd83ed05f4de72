"""What the corpus queries return, against plain Python on small tables; all texts are made up for the tests."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from fleetflow.llm import queries

WORD = re.compile("[^\x20\x09-\x0d]+")
MIXED = "Mail jo@site.example or 10.0.0.7, not 10.0.0.700; card 4111 1111 1111 1111, call +44 20 7946 0958 now."
PASSAGE = "the quick brown fox jumps over one lazy dog while seven grey geese look on"
TEXTS = [None, "", " \n\t ", "one", "one", MIXED, f"😀 é {MIXED}\n{MIXED}\n\n{MIXED}", PASSAGE.upper(), f"{PASSAGE} again " + "filler " * 400,
         "# same line $\n" * 30, " ".join(f"w{k}" for k in range(70)), " ".join(f"w{k}" for k in range(70)) + " a b c a b c", "x y z a-b"]
ITEMS = [("b2", PASSAGE), ("b1", "Lazy DOG"), ("b3", None), ("b4", "..."), ("b5", "w1 w2 w3"), ("b6", PASSAGE.replace("seven", "eight"))]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(k, text) for k, text in enumerate(TEXTS)], "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def by_document(frame, *columns):
    return {r.doc_id: tuple(r[c] for c in columns) for r in frame.collect()}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def luhn(number):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(number))) % 10 == 0


def test_personal_data_equals_plain_search(spark, folder):
    def digits(value):
        return re.sub("[^0-9]", "", value)

    kinds = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: max(map(int, v.split("."))) <= 255),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(digits(v)) <= 19 and luhn(digits(v))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(digits(v)) <= 15)}
    expected = {}
    for doc, text in enumerate(TEXTS):
        spans = [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for order, (kind, (pattern, valid)) in enumerate(kinds.items())
                 for m in re.finditer(pattern, text or "") if valid(m[0])]
        expected[doc] = (*(sum(s[1] == order for s in spans) for order in range(4)), sha(",".join(s[2] for s in sorted(spans))))
    assert expected[5][:4] == (1, 1, 1, 1)
    assert by_document(queries.personal_data(spark, folder), "n_email", "n_ip", "n_card", "n_phone", "base_sha256") == expected


def test_rule_counts_equal_plain_counts(spark, folder):
    expected = {}
    for doc, text in enumerate(TEXTS):
        words = WORD.findall(text or "")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {k + j for k, window in enumerate(windows) if often[window] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        expected[doc] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated),
                         len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    found = queries.quality_rules(spark, folder)
    assert by_document(found, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == expected
    verdicts = by_document(found, "kept", "failed")
    assert verdicts[10] == (True, None) and verdicts[9] == (False, "symbol_heavy") and verdicts[1] == (False, "too_short")


def test_benchmark_hits_equal_plain_search(spark, folder):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    expected = {}
    for doc, text in enumerate(TEXTS):
        own, hit, items = words(text), set(), set()
        for item, passage in ITEMS:
            sought = words(passage)
            size = min(13, len(sought))
            windows = [sought[k:k + size] for k in range(len(sought) - size + 1)] if size else []
            for at in (at for window in windows for at in range(len(own) - size + 1) if own[at:at + size] == window):
                hit.update(range(at, at + size))
                items.add(item)
        expected[doc] = len(own), len(hit), len(items), sha(",".join(sorted(items))), bool(hit) and 20 * len(hit) >= len(own)
    assert expected[7][2] > 1 and expected[7][4] and expected[8][1] and not expected[8][4]
    assert by_document(queries.benchmark_hits(spark, folder), "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == expected


def test_base_scores_equal_plain_counts(spark, folder):
    def tokens(text):
        return [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]

    unseen = {doc for doc in range(len(TEXTS)) if zlib.crc32(str(doc).encode()) % 7 == 2}
    counts = Counter(token for doc, text in enumerate(TEXTS) if doc not in unseen for token in tokens(text))
    total = sum(counts.values())
    rows = {r.doc_id: r for r in queries.language_scores(spark, folder).collect()}
    assert sorted(rows) == list(range(len(TEXTS)))
    for doc, text in enumerate(TEXTS):
        own, row = tokens(text), rows[doc]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (doc in unseen, len(own), sum(t in counts for t in own), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own))
        assert row.score < 0


def test_pipeline_packs_documents_once(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    pieces = sorted(corpus_pipeline.run(spark, tables).select("doc_id", "start", "length", "doc_tokens").collect())
    ends = {}
    for piece in pieces:
        assert piece.start == ends.get(piece.doc_id, 0)
        ends[piece.doc_id] = piece.start + piece.length
    assert ends == {piece.doc_id: piece.doc_tokens for piece in pieces}
    kept = [texts[doc] for doc in ends]
    assert len(texts) / 2 < len(kept) < len(texts) and len(set(kept)) == len(kept)
