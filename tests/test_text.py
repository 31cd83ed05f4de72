"""Word tokens, counts and the UTF-16 text rewrites."""

from records import lines_df, rows_of

from fleetflow.operators import text as tx

# Made-up lines covering empty, leading separators, punctuation only, accents and CJK.
LINES = ["Hello, hello world!", " lead", "", "!!!", "a_b c-d 42", "café olé", "你好"]


def test_tokens(spark):
    got = {}
    for p, o, pos, w in rows_of(tx.tokenize_words(lines_df(spark, LINES))):
        got.setdefault(o, []).append(w)
    assert got == {0: ["hello", "hello", "world"], 1: ["", "lead"], 2: [""], 4: ["a_b", "c", "d", "42"],
                   5: ["caf", "ol"]}


def test_word_counts(spark):
    got = dict(rows_of(tx.word_counts(lines_df(spark, LINES))))
    assert got["hello"] == 2 and got[""] == 2
    assert sum(got.values()) == 12 and len(got) == 10


def test_null_text_gives_nothing(spark):
    assert tx.tokenize_words(lines_df(spark, [None, "x"])).count() == 1


def test_tags_and_lengths_count_utf16_units(spark):
    df = lines_df(spark, ["hello", "engine", "abcd\U0001F600", ""])
    assert rows_of(tx.tag_long_texts(df), "tagged") == [("Rabcd\U0001F6006",), ("Rengine6",)]
    assert rows_of(tx.text_lengths(df), "src_offset", "length_text") == [(0, "5"), (1, "6"), (2, "6"), (3, "0")]


def test_top_words_rank_ties_by_code_point(spark):
    df = lines_df(spark, ["b a", "a b", "c", "B"])
    got = rows_of(tx.top_words(df, k=2))
    assert got == [(1, "b", 3), (2, "a", 2)]
