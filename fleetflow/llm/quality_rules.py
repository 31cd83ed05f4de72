"""Quality rules as a short-circuit cascade, cheapest rejections first.

Each rule says which of some texts fail.  On a sample of the documents every
rule is timed and its share of rejections counted; the rules then run in the
order of rejections per second, and each sees only the texts that passed those
before it.  The order changes the time, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.llm.shared import over_texts
from fleetflow.llm.words import _BYTE_CODES, SPACED, Words, byte_class, hash_runs, hash_windows, mix, read_words, row_slices, text_buffers

SYMBOLS = ~byte_class("#*$%&|<>")
LEAST_WORDS = 50
SAMPLE_TEXTS = 500          # most documents on which costs and rejections are estimated
REPEAT_WINDOW = 3

Rule = Callable[[pa.Array], np.ndarray]


def count_bytes(texts: pa.Array, *tables: np.ndarray) -> list[np.ndarray]:
    """Per text, how many of its bytes are in each table."""
    bounds, data = text_buffers(texts)
    out = [np.zeros(len(texts), np.int64) for _ in tables]
    for low, high in row_slices(bounds):
        part = data[bounds[low]:bounds[high]]
        for table, counts in zip(tables, out):
            counts[low:high] = np.diff(np.concatenate([[0], np.cumsum(table[part])])[bounds[low:high + 1] - bounds[low]])
    return out


def repeated_words(words: Words) -> np.ndarray:
    """Per text, the words inside three-word windows that occur twice or more in it."""
    windows, first = hash_windows(words, REPEAT_WINDOW, whole_short=False)
    rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
    _, group, counts = np.unique(mix(windows + rows.astype(np.uint64)), return_inverse=True, return_counts=True)
    begin = np.arange(len(windows)) - first[rows] + words.first[rows]
    inside = np.zeros(len(words.hashes), dtype=bool)
    for k in range(REPEAT_WINDOW):
        inside[begin[counts[group] > 1] + k] = True
    return np.bincount(words.rows[inside], minlength=len(words.counts))


def line_counts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Per text, its lines with a word, and those of them that equal an earlier line."""
    data = words.data
    inside = data != 10
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[words.bounds] = True
    begins, closes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    closes[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    hashes = hash_runs(data, inside, starts, ends, _BYTE_CODES)
    worded = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    rows = np.searchsorted(words.bounds, starts, side="right") - 1
    hashes, rows = hashes[worded], rows[worded]
    _, first = np.unique(mix(hashes + rows.astype(np.uint64)), return_index=True)
    lines = np.bincount(rows, minlength=len(words.counts))
    return lines, lines - np.bincount(rows[first], minlength=len(words.counts))


def by_words(texts: pa.Array, count: Callable[[Words], np.ndarray]) -> np.ndarray:
    parts = [count(words) for words in read_words(texts, SPACED, lower=False)]
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def too_short(texts: pa.Array) -> np.ndarray:
    return by_words(texts, lambda words: words.counts) < LEAST_WORDS


def symbol_heavy(texts: pa.Array) -> np.ndarray:
    """More than one symbol for every ten word characters."""
    symbols, characters = count_bytes(texts, SYMBOLS, SPACED)
    return 10 * symbols > characters


def shouting(texts: pa.Array) -> np.ndarray:
    """More than half of the ASCII letters are capitals."""
    codes = np.arange(256)
    capitals, small = count_bytes(texts, (codes >= 65) & (codes <= 90), (codes >= 97) & (codes <= 122))
    return capitals > small


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """More than half of the lines repeat an earlier one."""
    return by_words(texts, lambda words: np.greater(2 * line_counts(words)[1], line_counts(words)[0])).astype(bool)


def repetitive(texts: pa.Array) -> np.ndarray:
    """More than half of the words stand in repeated windows."""
    return by_words(texts, lambda words: 2 * repeated_words(words) > words.counts).astype(bool)


RULES: dict[str, Rule] = {"too_short": too_short, "symbol_heavy": symbol_heavy, "shouting": shouting,
                          "repeated_lines": repeated_lines, "repetitive": repetitive}


def order_rules(sample: pa.Array, rules: dict[str, Rule]) -> list[str]:
    """Rule names, most rejections per second on ``sample`` first."""
    gain = {}
    for name, rule in rules.items():
        rule(sample.slice(0, 1))
        began = time.perf_counter()
        rejected = int(rule(sample).sum())
        gain[name] = rejected / max(time.perf_counter() - began, 1e-6)
    return sorted(rules, key=lambda name: -gain[name])


def apply_rules(documents: DataFrame, carry: list[str], rules: dict[str, Rule] | None = None, counts: bool = False) -> DataFrame:
    """Run the cascade over every text.

    Returns ``row`` (struct of the carried columns) and failed, the first of ``rules`` that the
    text breaks or null: rejected texts are looked at again in the given order, so that the
    name doesn't depend on measured times.  With ``counts`` also n_words, word_chars,
    n_symbols, n_dup_lines and n_repeat_words of every text.  A null text is empty.
    """
    rules = rules or RULES
    texts = documents.select("text").where("text is not null")
    size = max(1, documents.count())
    sample = texts.where(F.pmod(F.xxhash64("text"), F.lit(max(1, size // SAMPLE_TEXTS))) == 0).limit(SAMPLE_TEXTS).collect()
    order = order_rules(pa.array([r.text for r in sample], pa.string()), rules)
    starts_character = (np.arange(256) & 0xC0) != 0x80

    def run(column: pa.Array) -> list[pa.Array]:
        failed, alive = np.full(len(column), None, object), np.arange(len(column))
        for name in order:
            alive = alive[~rules[name](column.take(pa.array(alive)))]
        unnamed = np.setdiff1d(np.arange(len(column)), alive)
        for name, rule in rules.items():
            broken = rule(column.take(pa.array(unnamed)))
            failed[unnamed[broken]] = name
            unnamed = unnamed[~broken]
        out = [pa.array(failed, pa.string())]
        if counts:
            per_word = [(w.counts, line_counts(w)[1], repeated_words(w)) for w in read_words(column, SPACED, lower=False)]
            n_words, dup_lines, repeats = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*per_word)) if per_word else [np.zeros(0, np.int64)] * 3
            characters, symbols = count_bytes(column, SPACED & starts_character, SYMBOLS)
            out += [pa.array(x, pa.int64()) for x in (n_words, characters, symbols, dup_lines, repeats)]
        return out

    more = ", n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long" if counts else ""
    return over_texts(documents, carry, "failed string" + more, run)
