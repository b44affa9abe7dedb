"""Running aggregates by key that stay balanced when one key is hot.

``Window.partitionBy(key)`` sends every row of a key to one task; a key
holding a third of the table would make that task the whole job.  Here the
rows are range-partitioned on ``(key, order)`` first, so a hot key is cut
into many slices; each slice runs its own window, and what earlier slices of
the same key contribute (their maxima) comes from a table that holds at most
one row per (slice, key), however hot the key is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import require_checkpoint_dir, shuffle_partitions


def running_agg(df: DataFrame, keys: list[str], order: Column | str, value: Column | str,
                out: str, how: str = "max", inclusive: bool = False,
                slices: int | None = None) -> DataFrame:
    """Add ``out``: the max (``how='max'``) or sum (``how='sum'``) of ``value`` over
    rows of the same ``keys`` that come before this row in ``order`` (and the
    row itself when ``inclusive``).  Null keys form a group of their own.

    ``order`` must be unique within a key.  For max, ``value`` may be any
    orderable type (structs compare field by field); nulls are ignored.
    """
    require_checkpoint_dir(df.sparkSession)
    agg = {"max": F.max, "sum": F.sum}[how]
    order_c = F.col(order) if isinstance(order, str) else order
    value_c = F.col(value) if isinstance(value, str) else value
    n = slices or shuffle_partitions(df.sparkSession)
    staged = df.withColumns({"_ord": order_c, "_val": value_c})
    # The range bounds come from a sample, so the sliced rows are checkpointed
    # (reliably, in the session's checkpoint folder): both uses below must see
    # the same slices, and the lineage is cut there.
    ranged = (staged.repartitionByRange(n, *keys, "_ord")
              .withColumn("_slice", F.spark_partition_id()).checkpoint(eager=True))
    end = Window.currentRow if inclusive else -1
    w = Window.partitionBy("_slice", *keys).orderBy("_ord").rowsBetween(Window.unboundedPreceding, end)
    local = ranged.withColumn("_local", agg("_val").over(w))
    totals = ranged.groupBy("_slice", *keys).agg(agg("_val").alias("_tot"))
    wc = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.withColumn("_carry", agg("_tot").over(wc)).drop("_tot")
    # Null is a key like any other, so its slices carry on as well.
    same = F.col("_slice") == F.col("_of_slice")
    for i, key in enumerate(keys):
        same &= F.col(key).eqNullSafe(F.col(f"_of_{i}"))
    carry = carry.select(F.col("_slice").alias("_of_slice"), *(F.col(key).alias(f"_of_{i}") for i, key in enumerate(keys)), "_carry")
    joined = local.join(carry, same, "left").drop("_of_slice", *(f"_of_{i}" for i in range(len(keys))))
    if how == "sum":
        best = F.coalesce(F.col("_local"), F.lit(0)) + F.coalesce(F.col("_carry"), F.lit(0))
    else:
        best = F.when(F.col("_carry").isNull(), F.col("_local")).when(
            F.col("_local").isNull(), F.col("_carry")).otherwise(F.greatest("_local", "_carry"))
    return joined.withColumn(out, best).drop("_ord", "_val", "_slice", "_local", "_carry")


def running_max(df: DataFrame, keys: list[str], order: Column | str, value: Column | str,
                out: str, inclusive: bool = False, slices: int | None = None) -> DataFrame:
    """Running max of ``value`` by key in ``order``; see :func:`running_agg`."""
    return running_agg(df, keys, order, value, out, "max", inclusive, slices)


def rank_by_key(df: DataFrame, keys: list[str], order: Column | str, out: str,
                slices: int | None = None) -> DataFrame:
    """0-based rank of each row within its key by ``order`` (unique within a key)."""
    return running_agg(df, keys, order, F.lit(1).cast("bigint"), out, "sum", False, slices)
