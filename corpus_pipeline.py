"""The corpus pipeline: documents in, a clean, de-duplicated and mixed corpus out.

Each stage takes ``(spark, docs, tables)``, where ``tables`` is the folder of
the reference tables (labels, benchmark), and returns the documents it keeps.
:func:`run` writes each stage's result as Parquet in the shared work folder
and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import classifiers, decontaminate, ftrl, mixing, near_dedup, suffix_dedup
from tessera.llm.stored import stored
from tessera.tables import read_table

TOXIC_FROM = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents scored below 0.7 by the toxicity model, which learns from those that have labels."""
    weights = ftrl.train(docs, read_table(spark, tables, "labels"), "toxic", classifiers.TOXICITY)
    return ftrl.below(docs, weights, classifiers.TOXICITY, TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group linked by a similarity of 0.8 or more."""
    return near_dedup.one_of_each(docs, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Texts without strings of 200 bytes that occur twice; documents left without a word go."""
    return suffix_dedup.without_repeats(docs, length=200).withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.without_leaks(docs, read_table(spark, tables, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
