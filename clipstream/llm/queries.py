"""The corpus operators applied to the tables of a data folder, whole tables each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipstream.llm import chat, decontamination, importance, language_id, licenses, mixing, quality_rules, ranked_search, simhash, substrings, warc
from clipstream.llm import personal_data as personal_data_spans
from clipstream.llm.shared import words
from clipstream.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document with its fingerprint and the smallest id among its near duplicates."""
    return simhash.near_duplicates(read_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of half as many words again takes, by source weights."""
    return mixing.mix(read_table(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Each document with how many of its words stand in passages of benchmark items, and of which."""
    docs, benchmark = read_table(spark, root, "documents", "doc_id", "text"), read_table(spark, root, "benchmark")
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated"
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Each document with the licence it is, and the licences that its lines name."""
    return licenses.find_licenses(read_table(spark, root, "documents", "doc_id", "text"), licenses.known_texts(spark))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Each document with how many words it loses because earlier documents have them, and a digest of the rest."""
    done = substrings.remove_repeated_passages(read_table(spark, root, "documents", "doc_id", "text"))
    rest = done.select("doc_id", "n_removed", F.explode(F.array(words(F.col("text")))).alias("kept"))
    return rest.select("doc_id", (F.size("kept") + F.col("n_removed")).alias("n_words"), "n_removed", F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Each document with what the quality rules count in it, and whether it and its source pass."""
    measured = quality_rules.measure(read_table(spark, root, "documents", "doc_id", "source", "text")).drop("text")
    return quality_rules.judge(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_failure_rate"
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language, predicted by a model that has not seen a quarter of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, root, "documents", "doc_id", "text", "lang")
    model = language_id.train(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.predict(F.col("text"), model).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))


def quality_sample(spark: SparkSession, root: str) -> DataFrame:
    """Each document's importance weight, and whether a sample as large as the share of good documents keeps it."""
    labels = read_table(spark, root, "labels", "doc_id", "quality")
    share = labels.agg(F.avg("quality")).first()[0] or 0.0
    return importance.resample(read_table(spark, root, "documents", "doc_id", "text"), labels.filter("quality = 1"), share)


def chat_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation as a training dialogue from each speaker's point of view."""
    return chat.rotate_perspectives(read_table(spark, root, "conversations"))


def web_archive(spark: SparkSession, root: str) -> DataFrame:
    """The records of web archives to which all pages have been written."""
    return warc.archive(read_table(spark, root, "pages"), date="2024-01-01T00:00:00Z").drop("url")


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.search(read_table(spark, root, "documents", "doc_id", "text"), read_table(spark, root, "benchmark"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Each document with the personal data in it: how many spans strict patterns find, a digest of these, and all spans."""
    found = personal_data_spans.find_personal_data(read_table(spark, root, "documents", "doc_id", "text"))
    strict = F.filter("spans", lambda s: s.strict)
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    number = lambda kind: F.size(F.filter(strict, lambda s: s.kind == kind)).cast("long")
    counts = [number(kind).alias(f"n_{kind}") for kind in personal_data_spans.KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(strict), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
