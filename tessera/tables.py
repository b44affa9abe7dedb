"""Reading the stored tables by name.

Every table is one Parquet file (or folder) ``<base>/<name>.parquet``.
Reading stays lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.functions.geometry import with_box

FEATURE_ATTRIBUTES = ("name", "kind", "code", "measure", "active", "updated_at", "note")

GEOM_TYPE = "struct<type:string,parts:array<array<struct<x:double,y:double>>>>"

FEATURE_SCHEMA = (
    "fid bigint, dataset string, src_file string, rec_no int, "
    f"geom {GEOM_TYPE}, "
    "name string, kind string, code int, measure double, active boolean, "
    "updated_at timestamp_ntz, note string"
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def read_features(spark: SparkSession, base: str) -> DataFrame:
    """The feature table with its flat box columns and vertex count."""
    return with_box(read_table(spark, base, "features"))
