"""Language identification: sums over all segmentations by brute force, and held-out accuracy, on texts made up for the tests."""

import base64
import math
import os
import random

import numpy as np
import pytest

from fleetflow.llm import language_id as li

SCHEMA = "doc_id long, text string, lang string, language string, row int"  # the last two clash with working columns
SYLLABLES = {"aa": ["ka", "mo", "ti", "lu"], "bb": ["schr", "ung", "ei", "mo"], "cc": ["ção", "é", "ti", "ri"]}


@pytest.fixture(scope="module")
def vocabulary(tmp_path_factory):
    """A small rank file: all bytes and some syllables."""
    pieces = [bytes([b]) for b in range(256)] + [s.encode() for own in SYLLABLES.values() for s in own] + [b" ka", b"kamo", b"Ka", b" "]
    path = tmp_path_factory.mktemp("vocabulary") / "pieces.tiktoken"
    path.write_text("".join(f"{base64.b64encode(p).decode()} {k}\n" for k, p in enumerate(dict.fromkeys(pieces))))
    return str(path)


def made_up(lang, seed, words):
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(words)).capitalize() + "."


def all_segmentations(word, chances):
    if not word:
        return 1.0
    return sum(chances[word[:k]] * all_segmentations(word[k:], chances) for k in range(1, len(word) + 1) if word[:k] in chances)


def test_forward_pass_sums_all_segmentations():
    names = [b" ", b"k", b"a", b"m", b"o", b"ka", b"mo", b"kamo", b" ka"]
    pieces, chances = li.Pieces(names), np.random.default_rng(1).dirichlet(np.ones(len(names)), 2).T
    data = np.frombuffer(b"kamokaakakam", np.uint8)
    words = li.pad_words(data, np.array([0, 6, 9]), np.array([6, 9, 12]))
    got = li.forward(pieces, words, chances)
    for row, word in enumerate([b" kamoka", b" aka", b" kam"]):
        for k in range(2):
            assert got[row, k] == pytest.approx(math.log(all_segmentations(word, dict(zip(names, chances[:, k])))))


def test_expected_counts_match_all_segmentations():
    names = [b" ", b"a", b"aa", b" a"]
    chance = np.array([0.2, 0.3, 0.4, 0.1])
    words = li.pad_words(np.frombuffer(b"aa", np.uint8), np.array([0]), np.array([2]))
    found = list(li.Pieces(names).found_in(words))
    cuts = {(0, 1, 1): 0.2 * 0.3 * 0.3, (0, 2): 0.2 * 0.4, (3, 1): 0.1 * 0.3}
    want = np.zeros(4)
    for cut, p in cuts.items():
        for piece in cut:
            want[piece] += 3 * p / sum(cuts.values())
    assert li.expected_counts(found, words, np.array([3.0]), chance) == pytest.approx(want)


def test_languages_of_unseen_texts(spark, vocabulary):
    languages = list(SYLLABLES)
    rows = [(i, made_up(languages[i % 3], i, 1 + i % 60), languages[i % 3], "x", 1) for i in range(300)]
    odd = [(1000, None, "aa", "x", 1), (1001, "", None, "x", 1), (1002, "12 !? 3", "bb", "x", 1), (None, made_up("cc", 9, 50), None, "x", 1), (1003, "kamoti" * 20_000, None, "x", 1), (1003, "kamoti" * 20_000, None, "x", 1)]
    documents = spark.createDataFrame(rows + odd, SCHEMA)
    model = li.train(documents.where("doc_id % 4 <> 2"), vocabulary)
    assert model.chances.sum(axis=0) == pytest.approx(1)
    got = [(r.row.doc_id, r.row.lang, r.language, r.score) for r in li.identify(documents, ["doc_id", "lang"], model).collect()]
    assert len(got) == 306 and all(0 <= score <= 1 for *_, score in got)
    unseen = [(lang, found) for doc, lang, found, _ in got if doc is not None and doc < 300 and doc % 4 == 2 and doc % 60 > 5]
    assert all(lang == found for lang, found in unseen)
    assert sorted((doc or 0, found, round(score)) for doc, _, found, score in got if doc is None or doc >= 1000) == [
        (0, "cc", 1), (1000, "und", 0), (1001, "und", 0), (1002, "und", 0), (1003, "aa", 1), (1003, "aa", 1)]


def test_nothing_to_learn_from(spark, vocabulary):
    documents = spark.createDataFrame([(1, "ka mo", None, "x", 1)], SCHEMA)
    model = li.train(documents, vocabulary)
    assert model is None and li.identify(documents, ["doc_id"], model).first().language == "und"
    assert li.identify(documents.limit(0), ["doc_id"], model).count() == 0


def test_public_vocabulary_is_read():
    pieces = li.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    assert len(pieces) > 10_000 and all(p == p.lower() for p in pieces)
