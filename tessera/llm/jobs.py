"""Named corpus jobs over the tables of one folder: ``(spark, tables)`` in, a report out."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import alignment, byte_bpe, classifiers, decontaminate, mixing, near_dedup, quality_rules, suffix_dedup, warc
from tessera.session import work_dir
from tessera.tables import read_table


def quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdicts of the quality rules for every document."""
    return quality_rules.judge(read_table(spark, tables, "documents"))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Learned quality of every document."""
    return classifiers.quality(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Learned toxicity of every document."""
    return classifiers.toxicity(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the place."""
    return decontaminate.leaks(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    return mixing.mix_report(read_table(spark, tables, "documents"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur twice."""
    return suffix_dedup.repeat_report(read_table(spark, tables, "documents"), length=200)


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.85, and the one of each that stays."""
    return near_dedup.near_duplicates(read_table(spark, tables, "documents"), percent=85)


def page_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages as WARC files in the shared work folder and report what they hold."""
    folder = work_dir(spark, "archive")
    warc.write_archive(read_table(spark, tables, "pages"), folder)
    return warc.archive_report(warc.read_archive(spark, folder))


def byte_tokens(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document and what they decode to, as digests.

    ``vocabulary`` defaults to ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    coded = read_table(spark, tables, "documents").select("doc_id", byte_bpe.encode("text", vocabulary).alias("ids"))
    both = coded.select("doc_id", "ids", byte_bpe.decode("ids", vocabulary).alias("decoded"))
    return both.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def token_alignment(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers match up in every document.

    ``folder`` holds ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``; it defaults to the one that TOKENIZER_DIR names.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    return alignment.report(read_table(spark, tables, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
