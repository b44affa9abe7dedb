"""Mixing sources to target weights by weighted fair queueing.

Each source queues its documents in a fixed shuffled order, all of them once,
then all again, up to ``MOST_COPIES`` times.  A queued document finishes at the
words queued up to its end divided by its source's target.  Taking documents
in order of finish times until the budget is spent serves every source in
proportion, so each ends near its target.

Within a source the finish times follow the shuffled order, so the outcome is
one place in that order per source and copy.  That small table is all that is
joined with the documents; their texts are never moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.stored import stored
from tessera.operators.scan import running_agg

WEIGHTS = (3.0, 1.0, 2.0)
BUDGET_SHARE = 1.5
MOST_COPIES = 2
_BLANK = " \t\n\x0b\f\r"


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    bare = F.btrim(text, F.lit(_BLANK))
    return F.when(F.length(bare) > 0, F.size(F.split(bare, r"[\x20\x09-\x0D]+"))).otherwise(0).cast("bigint")


def turn() -> Column:
    """The document's place in its source's shuffled queue; equal for repeated rows."""
    return F.xxhash64("doc_id", "text")


def targets(sizes: DataFrame, weights=WEIGHTS, budget_share: float = BUDGET_SHARE) -> DataFrame:
    """``source, source_size, target`` from ``source, size`` rows; one row per source.

    Sources take the weights in turn, by code point with null last.  The budget
    is shared by weight; no target exceeds ``MOST_COPIES`` times its source,
    and what that leaves over is shared among the others in the same way.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = (F.row_number().over(by_name) - 1) % len(weights)
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before, everything = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    top = F.col("source_size") * float(MOST_COPIES)
    weighed = (per_source.withColumn("weight", F.get(F.array(*map(F.lit, weights)), place))
               .withColumn("full_at", top / F.col("weight")))
    # Sources fill up in the order of full_at; the first one that the level left by those before it does not fill sets the level.
    levels = weighed.withColumn("rank", F.row_number().over(filling)).withColumn("level", (
        F.sum("source_size").over(everything) * budget_share - F.coalesce(F.sum(top).over(before), F.lit(0.0)))
        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    level = F.min(F.when(F.col("full_at") > F.col("level"), F.struct("rank", "level"))).over(everything)["level"]
    return levels.withColumn("final", level).select(
        "source", "source_size", F.when(F.col("final").isNull(), top).otherwise(F.least(top, F.col("final") * F.col("weight"))).alias("target"))


def plan(docs: DataFrame, weights=WEIGHTS, budget_share: float = BUDGET_SHARE) -> tuple[DataFrame, DataFrame]:
    """Sizes of all documents, and per source the last turn taken in each copy.

    Returns ``(doc_id, source, turn, size)`` and
    ``(source, source_size, target, last_turns)``.
    """
    sizes = stored(docs.select("doc_id", "source", turn().alias("turn"), word_count(F.col("text")).alias("size")), "sizes")
    shares = stored(targets(sizes, weights, budget_share), "targets")
    queued = running_agg(sizes.where("size > 0").select("source", "turn", "size"), ["source"], "turn", "size", "words", "sum", inclusive=True)
    share = shares.withColumnRenamed("source", "of")
    copies = (queued.join(share, F.col("source").eqNullSafe(F.col("of")))
              .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(MOST_COPIES - 1))))
              .withColumn("finish", (F.col("words") + F.col("copy") * F.col("source_size")) / F.col("target"))
              .select("source", "copy", "turn", "size", F.struct("finish", "source", "copy", "turn").alias("place")))
    budget = shares.agg(F.sum("target")).first()[0] or 0.0
    served = running_agg(copies, [], "place", "size", "spent", "sum", inclusive=True).where(F.col("spent") <= budget + 0.5)
    last = served.groupBy("source", "copy").agg(F.max("turn").alias("last")).groupBy(F.col("source").alias("of")).agg(
        F.collect_list("last").alias("last_turns"))
    return sizes, stored(shares.join(last, F.col("source").eqNullSafe(F.col("of")), "left").drop("of"), "last-turns")


def with_copies(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """``rows`` having ``source`` and ``turn``, with ``source_size``, ``target`` and the ``copies`` taken of each."""
    taken = F.size(F.filter(F.coalesce("last_turns", F.array().cast("array<bigint>")), lambda last: F.col("turn") <= last))
    return (rows.join(cuts.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .withColumn("copies", taken).drop("of", "last_turns"))


def mix_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs(doc_id, source, text)``: ``doc_id, size, source_size, target, taken``.

    A null source is a source of its own; empty and null texts are never taken.
    Repeated rows share one place in the queue and are taken together.
    """
    sizes, cuts = plan(docs)
    return with_copies(sizes, cuts).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")


def mix(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it takes them."""
    _, cuts = plan(docs)
    rows = docs.where(word_count(F.col("text")) > 0).select("source", turn().alias("turn"), F.struct("*").alias("row"))
    return with_copies(rows, cuts).where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
