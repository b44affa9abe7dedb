"""Intermediate tables in the shared folder, so later steps never recompute or lose them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tessera.session import work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage: an executor lost later costs no earlier step.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
