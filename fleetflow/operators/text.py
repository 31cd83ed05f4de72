"""Word count and the text rewrites of the text topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetflow.functions.textfn import utf16_length, word_tokens

LINE_KEY = ["src_partition", "src_offset"]


def unique_lines(lines: DataFrame) -> DataFrame:
    """Text lines with redelivered copies dropped; only the columns the jobs use travel."""
    return lines.select(*LINE_KEY, "text").distinct()


def tokens_of(lines: DataFrame) -> DataFrame:
    """Tokens of de-duplicated lines: ``src_partition, src_offset, pos, word``."""
    return (lines.where(F.col("text").isNotNull())
            .select(*LINE_KEY, F.posexplode(word_tokens(F.col("text"))).alias("pos", "word")))


def tokenize_words(lines: DataFrame) -> DataFrame:
    """Lower-case word tokens of every line, 0-based position among kept tokens."""
    return tokens_of(unique_lines(lines))


def word_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of every word over the whole topic (combined map-side)."""
    return tokenize_words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_words(lines: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, ties broken by code-point order of the word.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by one
    merge of ``k`` rows per partition, never a full sort.
    """
    counts = word_counts(lines)
    top = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    # Ranking k rows in one task is bounded by k.
    w = Window.orderBy(F.col("n").desc(), F.col("word").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "n")


def tag_lines(lines: DataFrame, min_length: int = 6) -> DataFrame:
    """Lines of at least ``min_length`` UTF-16 units as ``'R' + text + length`` (row by row)."""
    n = utf16_length(F.col("text"))
    return (lines.where(F.col("text").isNotNull() & (n >= min_length))
            .select(*LINE_KEY, F.concat(F.lit("R"), F.col("text"), n.cast("string")).alias("tagged")))


def length_lines(lines: DataFrame) -> DataFrame:
    """Each line's length in UTF-16 units as decimal text (row by row)."""
    return (lines.where(F.col("text").isNotNull())
            .select(*LINE_KEY, utf16_length(F.col("text")).cast("string").alias("length_text")))


def tag_long_texts(lines: DataFrame, min_length: int = 6) -> DataFrame:
    """Tagged long lines of the topic, copies once."""
    return tag_lines(unique_lines(lines), min_length)


def text_lengths(lines: DataFrame) -> DataFrame:
    """Lengths of the topic's lines, copies once."""
    return length_lines(unique_lines(lines))


# Reference SQL (DuckDB) -----------------------------------------------------

# Unique lines, their kept tokens and positions among kept tokens.
TOKENS_CTE = r"""
lines AS (
    SELECT DISTINCT ON (src_partition, src_offset) src_partition, src_offset, text
    FROM text_lines
),
kept AS (
    SELECT src_partition, src_offset,
           list_filter(regexp_split_to_array(lower(text), '[^A-Za-z0-9_]+'),
                       lambda w, i: w <> '' OR (i = 1 AND (lower(text) = ''
                                                          OR regexp_matches(lower(text), '[A-Za-z0-9_]'))))
               AS toks
    FROM lines WHERE text IS NOT NULL
),
tokens AS (
    SELECT src_partition, src_offset, (u.i - 1)::INTEGER AS pos, u.word
    FROM kept, unnest(toks) WITH ORDINALITY AS u(word, i)
)
"""

TOKENIZE_WORDS_SQL = "WITH " + TOKENS_CTE + "SELECT src_partition, src_offset, pos, word FROM tokens"

WORD_COUNTS_SQL = "WITH " + TOKENS_CTE + "SELECT word, count(*) AS n FROM tokens GROUP BY word"

TOP_WORDS_SQL = "WITH " + TOKENS_CTE + """
SELECT (row_number() OVER (ORDER BY n DESC, word ASC))::INTEGER AS rank, word, n
FROM (SELECT word, count(*) AS n FROM tokens GROUP BY word)
ORDER BY n DESC, word ASC LIMIT 100
"""

# UTF-16 length: code points plus one per character outside the basic plane.
_UTF16_LEN = r"(length(text) + length(regexp_replace(text, '[^\x{10000}-\x{10FFFF}]', '', 'g')))"

TAG_LONG_TEXT_SQL = f"""
SELECT src_partition, src_offset, 'R' || text || {_UTF16_LEN}::VARCHAR AS tagged
FROM (SELECT DISTINCT ON (src_partition, src_offset) src_partition, src_offset, text FROM text_lines)
WHERE text IS NOT NULL AND {_UTF16_LEN} > 5
"""

TEXT_LENGTH_SQL = f"""
SELECT src_partition, src_offset, {_UTF16_LEN}::VARCHAR AS length_text
FROM (SELECT DISTINCT ON (src_partition, src_offset) src_partition, src_offset, text FROM text_lines)
WHERE text IS NOT NULL
"""

READ_TEXT_SQL = """
SELECT DISTINCT ON (src_partition, src_offset) key, text, src_partition, src_offset, record_ts FROM text_lines
"""

WRITE_WORD_COUNTS_SQL = "WITH " + TOKENS_CTE + """
SELECT word AS message_key, count(*)::VARCHAR AS message_value FROM tokens GROUP BY word
"""

WORD_COUNT_JOB_SQL = "WITH " + TOKENS_CTE + """
SELECT word, count(*) AS n, count(*)::VARCHAR AS count_text FROM tokens GROUP BY word
"""
