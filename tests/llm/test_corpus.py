"""Corpus operators against brute force, round trips and held-out accuracy, on texts made up for the tests."""

import math
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from fleetflow.llm import (
    components,
    decontamination,
    disclosure,
    language_model,
    main_text,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    toxicity,
    warc,
)

SCHEMA = "doc_id long, text string, row string, node string, place int"  # the last three clash with working columns
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def documents(spark, rows):
    return spark.createDataFrame([(i, text, "r", "n", 1) for i, text in rows], SCHEMA)


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))


ODD = [(1, None), (2, ""), (3, "  \n\t"), (4, "one"), (4, "one"), (None, prose(1, 60)), (5, prose(1, 60)), (6, "é😀 " * 3000), (7, prose(2, 5000))]


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, (i + 1) % 2) for i in range(8)] + [(None, 1, 1), (3, None, None)], "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("rows", [ODD, []], ids=["odd", "empty"])
def test_odd_rows_keep_their_place(spark, labels, rows):
    docs = documents(spark, rows)
    tests = spark.createDataFrame([(1, None), (None, "one"), (2, prose(2, 20)), (2, prose(2, 20))], "item_id long, text string")
    assert decontamination.find_contamination(docs, tests, docs.columns).count() == len(rows)
    assert quality_rules.apply_rules(docs, ["doc_id"], counts=True).count() == len(rows)
    assert toxicity.score_toxicity(docs, labels, ["doc_id"]).where("score between 0 and 1").count() == len(rows)
    assert quality_classifier.grade_documents(docs, labels, ["doc_id"]).count() == len(rows)
    assert sorted(map(str, disclosure.without_personal_data(docs).collect())) == sorted(map(str, docs.collect()))
    found = near_duplicates.near_duplicates(docs)
    assert found.count() == len(rows)
    left = near_duplicates.without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert left.count() == (7 if rows else 0)  # repeated rows and the copy without id go
    model = language_model.train(docs)
    assert language_model.score_texts(docs, ["doc_id"], model).where("score <= 0").count() == len(rows)


def test_near_duplicates_equal_brute_force(spark):
    rng, rows = random.Random(3), []
    for group in range(12):
        words = prose(100 + group, 120).split()
        for _ in range(8):
            words = list(words)
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = "edit%d" % rng.randrange(10 ** 6)
            rows.append((len(rows), " ".join(words).title()))
    sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in (t.lower().split() for _, t in rows)]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(documents(spark, rows)).collect()}
    assert found == {k: (len(sets[k]), group[k]) for k in range(len(rows))}


def test_near_duplicates_in_different_blocks_of_a_bucket(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SPANNING_BLOCK", 1)
    monkeypatch.setattr(near_duplicates, "BANDS", 1)
    rows = [(k, prose(k // 2, 600) + " end" * (k % 2)) for k in range(24)]
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(documents(spark, rows)).collect()}
    assert found == {k: k - k % 2 for k in range(24)}


def test_components_of_a_path_and_a_star(spark):
    pairs = [(k, k + 1) for k in range(30)] + [(100, k) for k in range(101, 140)] + [(7, 7)]
    found = {r.node: r.cluster for r in components.connect(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(31)}, **{k: 100 for k in range(100, 140)}}


def test_decontamination_in_blocks(spark, monkeypatch):
    passage = prose(5, 30)
    rows = [(1, f"{prose(6, 100)} {passage.upper()}! {prose(7, 100)}"), (2, prose(8, 100)), (3, " ".join(passage.split()[:12])), (4, "short item here")]
    tests = spark.createDataFrame([(10, passage), (9, passage), (11, "Short, item")], "item_id long, text string")
    for size in (10 ** 6, 100):
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", size)
        found = {r.row.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in
                 decontamination.find_contamination(documents(spark, rows), tests, ["doc_id"]).collect()}
        assert found == {1: (230, 30, ["10", "9"], True), 2: (100, 0, [], False), 3: (12, 0, [], False), 4: (3, 2, ["11"], True)}


def test_personal_data_spans(spark):
    # Invented addresses and numbers.
    text = "é a@b.co_x@c.de.fr, 1.2.3.4.5 256.1.1.1, 4111 1111 1111 1111 or +1 (555) 010-2030."
    found = disclosure.find_personal_data(documents(spark, [(1, text)]), ["doc_id"]).first()
    assert [(s.kind, text[s.start:s.end]) for s in found.entities] == [
        ("email", "a@b.co"), ("email", "_x@c.de.fr"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-2030")]
    masked = disclosure.without_personal_data(documents(spark, [(1, text)])).first().text
    assert masked == "é [EMAIL][EMAIL], [IP].5 256.1.1.1, [CARD] or [PHONE]."


def test_terms_that_disclose_an_address_are_marked(spark):
    rows = [(k, f"{prose(k, 30)} as Zebulon wrote from zeb@mail.test about {prose(50 + k, 30)}") for k in range(6)]
    rows += [(100 + k, f"{prose(200 + k, 30)} as wrote from about {prose(300 + k, 30)}") for k in range(200)]
    found = disclosure.find_personal_data(documents(spark, rows), ["doc_id"]).where("size(entities) > 0").collect()
    assert {tuple(s.value for s in r.spans if s.kind == "term") for r in found} == {("zebulon",)}


def marked_terms(spark, rows):
    found = disclosure.find_personal_data(documents(spark, rows), ["doc_id"]).collect()
    return {r.row.doc_id: [(s.start, s.value) for s in r.spans if s.kind == "term"] for r in found}


def test_copies_of_a_text_do_not_hide_a_term(spark):
    # Invented name and address.
    rows = [(k, f"{prose(k, 30)} as Zebulon wrote from zeb@mail.test about {prose(50 + k, 30)}") for k in range(4)]
    rows += [(1000 + k, rows[0][1]) for k in range(50)] + [(100 + k, f"{prose(200 + k, 30)} as wrote from about {prose(300 + k, 30)}") for k in range(200)]
    found = marked_terms(spark, rows)
    assert all("zebulon" in [value for _, value in found[k]] for k in [*range(4), *range(1000, 1050)])


def test_disclosing_terms_are_marked_in_all_texts(spark):
    # Invented name and address.
    rows = [(k, f"{prose(k, 30)} as Zebulon wrote from zeb@mail.test about {prose(50 + k, 60)} to Zebulon, too") for k in range(5)]
    rows += [(50, f"{prose(60, 30)} met Zebulon. {prose(61, 9)}")] + [(100 + k, f"{prose(200 + k, 30)} as met wrote to from about too {prose(300 + k, 30)}") for k in range(200)]
    found = marked_terms(spark, rows)
    for k, text in rows[:6]:
        assert [at for at, value in found[k] if value == "zebulon"] == [m.start() for m in re.finditer("Zebulon", text)]


def test_short_quoted_and_outer_words_can_disclose(spark):
    # Invented name and address.
    texts = ["Kim: kim@mail.test", '"Kim" kim@mail.test', "(Kim) kim@mail.test", "kim@mail.test Kim-", "kim@mail.test, Kim"]
    rows = [*enumerate(texts), *((100 + k, prose(k, 30)) for k in range(200))]
    found = marked_terms(spark, rows)
    assert {k: found[k] for k in range(5)} == {k: [(text.index("Kim"), "kim")] for k, text in enumerate(texts)}


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizer files")
def test_packing_keeps_every_token_once(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    rows = [(i, text) for i, text in enumerate(t for _, t in ODD)]
    windows, ids = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(documents(spark, rows), TOKENIZER).collect():
        windows[r.sequence_id].append((r.offset, r.length, r.context))
        ids[r.doc_id].append((r.start, r.ids))
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
    for i, text in rows:
        assert [x for _, part in sorted(ids[i]) for x in part] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for parts in windows.values():
        parts.sort()
        assert [at for at, _, _ in parts] == [sum(n for _, n, _ in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n, _ in parts) == parts[0][2] <= packing.LONGEST


def test_archives_round_trip(spark):
    pages = [(3, "http://a.test/ x", "<p>same</p>"), (1, None, "<p>same</p>"), (2, "u", None), (4, "u", ""), (5, "u", "ü" * 100_000), (None, "u", "<p>same</p>")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    archives = warc.write_archives(frame, warc.archive_folder(frame))
    found = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes, r.payload) for r in warc.read_archives(archives).collect()}
    assert found == {1: ("response", None, 11, b"<p>same</p>"), 3: ("revisit", 1, 11, None), None: ("revisit", 1, 11, None),
                     2: ("response", None, 0, b""), 4: ("revisit", 2, 0, None), 5: ("response", None, 200_000, ("ü" * 100_000).encode())}


def test_missing_segments_are_noticed():
    parts = [{"number": k, "total": 6 if k == 3 else 0, "headers": "A: b", "block": b"xy"} for k in (3, 1, 2)]
    assert warc.join_segments(parts) == ({"A": "b"}, b"xyxyxy")
    for lost in range(3):
        with pytest.raises(ValueError):
            warc.join_segments([p for k, p in enumerate(parts) if k != lost])


def plain_language_model(texts):
    """The same model with dictionaries; returns p(word | word before) and the vocabulary."""
    pairs = Counter(pair for t in texts for pair in zip(["<s>", *t.split()], [*t.split(), "</s>"]))
    context, before = Counter(), Counter()
    for (v, w), n in pairs.items():
        context[v] += n
        before[w] += 1

    def discounts(counts):
        n1, n2, n3, n4 = (sum(n == k for n in counts) for k in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        assert n1 and n2 and n3
        return [0, *(min(max(d, 0.05), top) for d, top in ((1 - 2 * y * n2 / n1, 1), (2 - 3 * y * n3 / n2, 1.95), (3 - 4 * y * n4 / n3, 2.95)))]

    high, low = discounts(pairs.values()), discounts(before.values())
    left = sum(low[min(n, 3)] for n in before.values()) / len(pairs)

    def p(w, v):
        lower = max(before[w] - low[min(before[w], 3)], 0) / len(pairs) + left / (len(before) + 1)
        if not context[v]:
            return lower
        rest = sum(high[min(n, 3)] for (a, _), n in pairs.items() if a == v) / context[v]
        return max(pairs[v, w] - high[min(pairs[v, w], 3)], 0) / context[v] + rest * lower
    return p, [*before]


def test_language_model_equals_plain_one_and_adds_up_to_one(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices("a b c d e f g".split(), [9, 5, 4, 3, 2, 1, 1], k=rng.randint(3, 30))) for _ in range(60)] + [
        f"a x{k} b y{k % 9} z{k // 2} u{k // 5}" for k in range(40)]
    p, vocabulary = plain_language_model(texts)
    for v in ("<s>", "a", "x3", "unseen"):
        assert sum(p(w, v) for w in [*vocabulary, "unseen"]) == pytest.approx(1)
    model = language_model.train(documents(spark, list(enumerate(texts))))
    assert model.vocabulary == len(vocabulary)
    scored = [*texts, "", "unseen", "unseen a", "g x3 unseen y1 b", "a " * 500]
    found = {r.row.doc_id: r.score for r in language_model.score_texts(documents(spark, list(enumerate(scored))), ["doc_id"], model).collect()}
    for k, t in enumerate(scored):
        assert found[k] == pytest.approx(sum(math.log10(p(w, v)) for v, w in zip(["<s>", *t.split()], [*t.split(), "</s>"])))


def test_pairs_seen_once_score_above_unseen_pairs(spark):
    model = language_model.train(documents(spark, [(k, f"l{k} r{k}") for k in range(20)]))
    scored = language_model.score_texts(documents(spark, [(1, "l3 r3"), (2, "l3 r4")]), ["doc_id"], model)
    found = {r.row.doc_id: r.score for r in scored.collect()}
    assert found[1] > found[2] + 0.5


def held_out_accuracy(texts, marks, fit_and_predict):
    half = len(texts) // 2
    return np.mean(fit_and_predict(texts[:half], marks[:half], texts[half:]) == np.array(marks[half:]))


def test_toxic_words_are_learnt_from_documents():
    # Invented insults mark the toxic texts.
    rng = random.Random(5)
    marks = [k % 2 for k in range(400)]
    texts = [prose(k, 60) + (f". You {rng.choice(['grobnik', 'grobnak', 'vuzzle'])} " if m else ". ") + prose(1000 + k, 20) for k, m in enumerate(marks)]

    def run(known, known_marks, unknown):
        chain, weights = toxicity.fit(list(zip(known, known_marks)))
        out = []
        for words in toxicity.read_words(pa.array(unknown), toxicity.ALPHANUMERIC):
            before, after, _ = chain.odds(toxicity.word_features(words), toxicity.lines(words))
            odds = before * after
            out.append(toxicity.evidence(odds / (1 + odds), words.first) @ weights > 0)
        return np.concatenate(out)

    assert held_out_accuracy(texts, marks, run) > 0.97


def test_grades_are_learnt_in_order():
    marks = [k % 3 for k in range(300)]
    texts = [re.sub(" ", ["## ", "! ", " "][m], prose(k, 80)) for k, m in enumerate(marks)]

    def run(known, known_marks, unknown):
        model = quality_classifier.fit(quality_classifier.features(pa.array(known)), np.array(known_marks), 3)
        assert model.thresholds[0] < model.thresholds[1]
        return (model.tails(quality_classifier.features(pa.array(unknown))) > 0.5).sum(axis=1)

    assert held_out_accuracy(texts, marks, run) > 0.95


def test_rule_order_does_not_change_the_verdict():
    texts = pa.array([prose(1, 80), "ABC " * 60, "short", "x### " * 80, (prose(2, 9) + "\n") * 30, None])
    verdicts = {name: rule(texts).tolist() for name, rule in quality_rules.RULES.items()}
    assert [any(v[k] for v in verdicts.values()) for k in range(6)] == [False, True, True, True, True, True]
    assert set(quality_rules.order_rules(texts, quality_rules.RULES)) == set(quality_rules.RULES)


def test_main_text_leaves_the_rest_of_the_page():
    page = """<html><head><title>T</title><script>var a = "<p>no</p>"</script></head><body><nav><a href=/>Home</a></nav>
      <div class="cookie-notice">We use cookies on this site to make it work.</div>
      <article><h1>Head &amp; line</h1><p>First <b>bold</b>\n text&nbsp;here.<p>Second.<form><p>Your mail</form></article>
      <section id="comments"><p>A reader says something long enough to look like text.</p></section><footer>&copy; x</footer>"""
    tree = main_text.grow(main_text.LABELLED)
    assert main_text.main_text(page, tree) == "Head & line\n\nFirst bold text here.\n\nSecond."
    assert [main_text.main_text(p, tree) for p in ("", "<p", "<!-- x", "<a b='")] == ["", "", "", ""]


def test_layout_names_around_an_article_do_not_hide_it():
    tree = main_text.grow(main_text.LABELLED)
    words = "The ferry leaves the harbour at noon and reaches the island before the shops close for the day."
    story = f"<article><h1>Ferry</h1><p>{words}</p></article>"
    for page in (f'<body class="home no-sidebar"><p>{words}</p></body>', f'<body class="search"><div>{words}</div></body>',
                 f'<div class="content with-sidebar"><p>{words}</p></div>'):
        assert main_text.main_text(page, tree) == words
    for page in (f'<div class="content side">{story}</div>', f'<div id="search"><div class="menu">{story}</div></div>', f'<form>{story}</form>',
                 f'<main class="notice">{story}</main>', story.replace("<article", '<article class="header"')):
        assert main_text.main_text(page, tree) == f"Ferry\n\n{words}"
    assert main_text.main_text(f'<div class="side"><p>{words}</p>{story}</div>', tree) == f"{words}\n\nFerry\n\n{words}"
    assert main_text.main_text(f'{story}<section id="comments"><article class="comment"><p>{words}</p></article></section>', tree) == f"Ferry\n\n{words}"


def test_pairs_just_below_the_threshold_leave_no_rows(spark, monkeypatch):
    """Documents that are all a little too different are compared where they meet; what is written grows with their number."""
    base, rows = prose(8, 100).split(), []
    for k in range(120):
        own = list(base)
        own[50:54] = [f"w{k}x{j}" for j in range(4)]
        rows.append((k, " ".join(own)))   # 88 of 104 shingles in common: 84.6 %
    written, kept = {}, near_duplicates.keep

    def count(frame, label):
        written[label] = (out := kept(frame, label)).count()
        return out

    monkeypatch.setattr(near_duplicates, "keep", count)
    groups = near_duplicates.near_duplicates(documents(spark, rows)).select("component_id").distinct().count()
    assert groups == 120
    assert written["links-between-clusters"] == 0 and written["open-members"] <= 120 * near_duplicates.BANDS


def test_large_archives_are_read_in_linear_time():
    """32 MB of small records; copying the rest of the archive at each record would take many minutes."""
    one = b"".join(warc.page_records(1, "http://a", random.Random(1).randbytes(3000), None, 0))
    content = one * (32_000_000 // len(one))
    began = time.process_time()
    assert sum(1 for _ in warc.read_records(content)) == 32_000_000 // len(one)
    assert time.process_time() - began < 30
    with pytest.raises(ValueError):
        list(warc.read_records(content[:-5]))


def test_main_text_keeps_sections_links_and_text_after_stray_quotes():
    tree = main_text.grow(main_text.LABELLED)
    words = "Plain words of a paragraph that is long enough to be read as text."
    for kept in (f'<section id="side-effects"><h2>Effects</h2><p>{words}</p></section>', f'<section id="related-work"><h2 id="search">Effects</h2><p>{words}</p></section>',
                 f'<p class="a"">Effects</p><p>{words}</p>', f'<p><a href="x">Effects</a></p><p>{words}</p>', f'<div class="side-effects">Effects</div><p>{words}</p>'):
        for page in (f"<body><article><p>First.</p>{kept}</article></body>", f"<body><div><p>First words.</p>{kept}</div></body>"):
            text = main_text.main_text(page, tree)
            assert "Effects" in text and words in text, page
    for dropped in ("related-posts", "site-header", "nav", "comment-list comments", "ad-slot-2"):
        assert main_text.main_text(f'<article><p>{words}</p></article><div class="{dropped}">Other</div>', tree) == words, dropped
    used = []
    nodes = [tree]
    while nodes:
        if isinstance(node := nodes.pop(), tuple):
            used.append(node[0])
            nodes += node[2:]
    assert {3, 5} <= set(used)   # the link densities of both neighbours
