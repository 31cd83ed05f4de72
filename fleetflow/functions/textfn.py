"""Text expressions: word tokens and UTF-16 lengths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between words: any run of characters other than ASCII letters, digits, underscore.
NON_WORD_RUN = r"[^A-Za-z0-9_]+"
WORD_CHAR = r"[A-Za-z0-9_]"


def word_tokens(text: Column) -> Column:
    """Lower-cased word tokens of a line, as ``array<string>``.

    The line is cut at every run of non-word characters.  Empty pieces are
    dropped, except a leading one when the line is empty or has a word
    character: ``""`` gives ``[""]``, ``" lead"`` gives ``["", "lead"]`` and
    ``"!!!"`` gives ``[]``.
    """
    low = F.lower(text)
    keep_leading = (low == F.lit("")) | low.rlike(WORD_CHAR)
    return F.filter(F.split(low, NON_WORD_RUN, -1),
                    lambda w, i: (w != F.lit("")) | ((i == 0) & keep_leading))


def utf16_length(text: Column) -> Column:
    """Length of a text in UTF-16 code units (a character outside the BMP counts 2)."""
    return (F.octet_length(F.encode(text, "UTF-16BE")) / 2).cast("long")
