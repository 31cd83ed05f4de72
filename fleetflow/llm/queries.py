"""Each corpus operator applied to the tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.llm import conversation_repair as cr
from fleetflow.llm import decontamination as dc
from fleetflow.llm import disclosure as pii
from fleetflow.llm import language_id as li
from fleetflow.llm import language_model as lm
from fleetflow.llm import main_text as mt
from fleetflow.llm import near_duplicates as nd
from fleetflow.llm import packing
from fleetflow.llm import quality_classifier as qc
from fleetflow.llm import quality_rules as qr
from fleetflow.llm import ranked_search as rs
from fleetflow.llm import toxicity as tox
from fleetflow.llm import warc
from fleetflow.llm.labelled import held_out


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its near-duplicate group and whether it stays."""
    return nd.near_duplicates(table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id", "kept")


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the benchmark items that occur in it and whether it is contaminated."""
    found = dc.find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"), ["doc_id"])
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The pieces of all documents in training sequences; ``tokenizers`` defaults to ``TOKENIZER_DIR``."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(table(spark, folder, "documents"), path, with_ids=False)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the places of personal data and of terms that disclose it."""
    found = pii.find_personal_data(table(spark, folder, "documents"), ["doc_id"])

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("entities", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("row.doc_id", *(count(kind) for kind in pii.PATTERNS), F.sha2(listed("entities"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Per document a toxicity score and the number of toxic words."""
    scored = tox.score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"), ["doc_id"])
    return scored.select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), F.size("spans").alias("n_toxic_words"))


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its expected grade, the chances of each grade or better, and whether it is kept."""
    graded = qc.grade_documents(table(spark, folder, "documents"), table(spark, folder, "labels"), ["doc_id"])
    return graded.select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "expected_grade", "tail_1", "tail_2", "kept")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the counts that rules look at, and the verdict of the cascade."""
    found = qr.apply_rules(table(spark, folder, "documents"), ["doc_id"], counts=True)
    failed = (F.col("n_words") < qr.LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                        (~failed & F.col("failed").isNull()).alias("kept"), "failed")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page its main text."""
    return mt.extract_main_text(table(spark, folder, "pages"), ["page_id", "url"]).select("row.page_id", "row.url", "text", "n_chars")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and read their records back."""
    pages = table(spark, folder, "pages")
    records = warc.read_archives(warc.write_archives(pages, warc.archive_folder(pages)), with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its log probability under a model of the documents outside one of seven folds."""
    documents = table(spark, folder, "documents")
    tested = held_out(F.col("doc_id"), folds=7, fold=2)
    model = lm.train(documents.where(~tested))
    scored = lm.score_texts(documents, ["doc_id"], model).withColumn("doc_id", F.col("row.doc_id"))
    return scored.select("doc_id", tested.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and digest of the repaired turns for each conv_id in ``conversations``.

    One without any turns in ``turns`` has no faults and an empty repair.
    """
    plans = cr.plan_repairs(turns)
    digests = cr.conversation_digests(cr.repair_turns(turns, plans))
    found = (conversations.select("conv_id").distinct().unionByName(plans.drop("plans"), allowMissingColumns=True)
             .unionByName(digests.withColumnRenamed("sha256", "repaired_sha256"), allowMissingColumns=True))
    nothing = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    return found.groupBy("conv_id").agg(*(F.coalesce(F.max(c), nothing.get(c, F.lit(0))).alias(c) for c in found.columns[1:]))


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return rs.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def text_languages(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Per document its language, learned outside one of four folds; ``tokenizers`` defaults to ``TOKENIZER_DIR``."""
    documents = table(spark, folder, "documents")
    tested = held_out(F.col("doc_id"), folds=4, fold=2)
    model = li.train(documents.where(~tested), os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    found = li.identify(documents, ["doc_id"], model).select("row.doc_id", F.col("language").alias("lang_pred"), "score")
    return found.select("doc_id", tested.alias("held_out"), "lang_pred", "score")
