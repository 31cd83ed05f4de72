"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: Column, folds: int = FOLDS, fold: int = 0) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def labelled_texts(documents: DataFrame, labels: DataFrame, grade: Column, grades: int, most: int) -> list[tuple[str, int]]:
    """At most ``most`` (text, grade) for each of the grades 0 to ``grades`` - 1, outside the held-out fold.

    The choice follows a hash of the document's id, so it is the same at every run.  Labels
    without id or grade are left out; of several grades of a document the lowest counts.
    """
    graded = labels.select("doc_id", grade.alias("grade")).where(F.col("grade").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    graded = graded.groupBy("doc_id").agg(F.min("grade").alias("grade"))
    chosen = None
    for g in range(grades):
        part = graded.where(F.col("grade") == g).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        chosen = part if chosen is None else chosen.union(part)
    found = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most grades * most rows
    return sorted((r.text or "", r.grade) for r in found.select("text", "grade").distinct().orderBy(F.xxhash64("text")).limit(2 * grades * most).collect())
