"""Open a feature folder or file with the reader its name calls for.

Shapefile sets (``.shp``), GeoJSON (``.geojson``/``.json``: one Feature per
line, or a FeatureCollection when ``collection`` is set), and Parquet (the
default, a stored dataset or index).  Folders are searched recursively.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.geojson import read_feature_collections, read_geojson_lines
from tessera.sources.shapefile import read_shapefiles


def detect_format(path: str) -> str:
    """'shapefile', 'geojson' or 'parquet' from the path's extension or contents."""
    from tessera.sinks.shapefile import local_path
    try:
        path = local_path(path)
    except ValueError:
        return "parquet"
    lower = path.lower().rstrip("/")
    if lower.endswith(".shp"):
        return "shapefile"
    if lower.endswith((".geojson", ".json")):
        return "geojson"
    if os.path.isdir(path):
        for _, _, files in os.walk(path):
            names = [f.lower() for f in files]
            if any(f.endswith(".shp") for f in names):
                return "shapefile"
            if any(f.endswith((".geojson", ".json")) for f in names):
                return "geojson"
    return "parquet"


def read_any(spark: SparkSession, path: str, collection: bool = False) -> DataFrame:
    """Feature rows from ``path`` using the detected reader."""
    kind = detect_format(path)
    if kind == "shapefile":
        return read_shapefiles(spark, path)
    if kind == "geojson":
        reader = read_feature_collections if collection else read_geojson_lines
        return reader(spark, path)
    return spark.read.option("recursiveFileLookup", True).parquet(path)
