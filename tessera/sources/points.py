"""Point features from space-delimited text, by column name or by position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.geometry import make_point
from tessera.sources.geojson import dataset_from_path


def read_points_named(spark: SparkSession, paths, x: str = "x", y: str = "y", id_col: str = "fid",
                      sep: str = " ") -> DataFrame:
    """Files with a header line: the point from columns ``x`` and ``y``.

    Every column is read as text (no schema inference pass); a coordinate
    that is not a finite number gives a null geometry.
    """
    df = spark.read.option("header", True).option("sep", sep).option("inferSchema", False).csv(paths)
    return df.select(dataset_from_path(F.input_file_name()).alias("dataset"),
                     F.col(id_col).try_cast("bigint").alias("fid"),
                     make_point(F.col(x).try_cast("double"), F.col(y).try_cast("double")).alias("geom"))


def read_points_positional(spark: SparkSession, paths, x: int = 1, y: int = 2, id_col: int = 0,
                           sep: str = " ") -> DataFrame:
    """Headerless files: the point from 0-based columns ``x`` and ``y``."""
    df = spark.read.option("header", False).option("sep", sep).option("inferSchema", False).csv(paths)
    return df.select(dataset_from_path(F.input_file_name()).alias("dataset"),
                     F.col(f"_c{id_col}").try_cast("bigint").alias("fid"),
                     make_point(F.col(f"_c{x}").try_cast("double"), F.col(f"_c{y}").try_cast("double")).alias("geom"))
