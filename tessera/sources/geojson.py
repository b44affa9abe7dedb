"""GeoJSON in: one-Feature-per-line files and whole FeatureCollection files, both split across tasks.

A collection is one JSON document.  Its features all begin alike, with
``{"type":"Feature"`` in the spelling of the program that wrote them, so Spark's
text reader can take that as the line separator and cut a large document there.
Inside a JSON string the quotes are escaped, so text never looks like it.

Both read with a declared schema; ``coordinates`` is taken as raw JSON text
and parsed per geometry type with ``from_json``, then flattened to the
feature layout (polygon rings in order, shells before their holes).  A null
coordinate, which the writer uses for a non-finite value, reads back as NaN.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.tables import GEOM_TYPE

PROPERTIES = ("fid bigint, src_file string, rec_no int, name string, kind string, code int, "
              "measure double, active boolean, updated_at string, note string")
FEATURE = f"struct<type:string,geometry:struct<type:string,coordinates:string>,properties:struct<{PROPERTIES.replace(' ', ':').replace(',:', ',')}>>"
LINE_SCHEMA = (f"type string, geometry struct<type:string,coordinates:string>, "
               f"properties struct<{PROPERTIES.replace(' ', ':').replace(',:', ',')}>")
COLLECTION_SCHEMA = f"type string, features array<{FEATURE}>"

OUTPUT_COLUMNS = ("fid", "dataset", "src_file", "rec_no", "geom", "name", "kind", "code", "measure",
                  "active", "updated_at", "note")


def _pt(p) -> Column:
    nan = F.lit(float("nan"))
    return F.struct(F.coalesce(F.get(p, 0), nan).alias("x"), F.coalesce(F.get(p, 1), nan).alias("y"))


def geometry_from_json(gtype: Column, coords: Column) -> Column:
    """The feature-layout geom struct from a GeoJSON type and coordinates text."""
    a1 = F.from_json(coords, "array<double>")
    a2 = F.from_json(coords, "array<array<double>>")
    a3 = F.from_json(coords, "array<array<array<double>>>")
    a4 = F.from_json(coords, "array<array<array<array<double>>>>")
    empty = F.array().cast("array<array<struct<x:double,y:double>>>")
    parts = (F.when((gtype == "Point") & (F.size(a1) == 0), empty)
             .when(gtype == "Point", F.array(F.array(_pt(a1))))
             .when(gtype == "MultiPoint", F.transform(a2, lambda p: F.array(_pt(p))))
             .when((gtype == "LineString") & (F.size(a2) == 0), empty)
             .when(gtype == "LineString", F.array(F.transform(a2, _pt)))
             .when(gtype.isin("MultiLineString", "Polygon"),
                   F.transform(a3, lambda part: F.transform(part, _pt)))
             .when(gtype == "MultiPolygon",
                   F.flatten(F.transform(a4, lambda poly: F.transform(poly, lambda r: F.transform(r, _pt))))))
    return F.when(gtype.isNotNull(), F.struct(gtype.alias("type"), parts.alias("parts"))).cast(GEOM_TYPE)


def dataset_from_path(path: Column) -> Column:
    """``.../dataset=<name>/...`` (decoded) when present, else the file name without extension."""
    part = F.regexp_extract(path, r"/dataset=([^/]*)/", 1)
    stem = F.regexp_extract(path, r"([^/]*?)(\.[^./]*)?$", 1)
    return F.when(F.length(part) > 0, F.url_decode(part)).otherwise(stem)


def _flatten(features: DataFrame) -> DataFrame:
    p = F.col("f.properties")
    return features.select(
        p["fid"].alias("fid"), "dataset", p["src_file"].alias("src_file"), p["rec_no"].alias("rec_no"),
        geometry_from_json(F.col("f.geometry.type"), F.col("f.geometry.coordinates")).alias("geom"),
        p["name"].alias("name"), p["kind"].alias("kind"), p["code"].alias("code"),
        p["measure"].alias("measure"), p["active"].alias("active"),
        F.to_timestamp_ntz(p["updated_at"]).alias("updated_at"), p["note"].alias("note"))


def read_geojson_lines(spark: SparkSession, paths) -> DataFrame:
    df = spark.read.schema(LINE_SCHEMA).json(paths)
    return _flatten(df.select(F.struct(*df.columns).alias("f"),
                              dataset_from_path(F.input_file_name()).alias("dataset")))


#: Bytes at the start of a collection in which its first feature is looked for.
HEAD_BYTES = 1 << 16
_OPENING = re.compile(r'\{\s*"type"\s*:\s*"Feature"')


def _opening(spark: SparkSession, path: str) -> str | None:
    """How features of this collection begin; null if the first one isn't near the start or begins otherwise."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    stream = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(place)
    try:
        found = _OPENING.search(bytes(stream.readNBytes(HEAD_BYTES)).decode("utf-8", "ignore"))
    finally:
        stream.close()
    return found and found[0]


def _cut_collections(spark: SparkSession, paths: list[str], opening: str) -> DataFrame:
    rows = spark.read.option("lineSep", opening).text(paths).select("value", dataset_from_path(F.input_file_name()).alias("dataset"))
    # What stands before the first feature isn't one.  What follows a feature's closing brace is not read.
    text = rows.where(F.col("value").rlike(r"^\s*[,}]")).select("dataset", F.concat(F.lit(opening), "value").alias("value"))
    whole = F.from_json("value", "type string, geometry struct<type:string,coordinates:string>, properties string", {"mode": "FAILFAST"})
    return text.select("dataset", whole.alias("w")).select(
        F.struct("w.type", "w.geometry", F.from_json("w.properties", PROPERTIES).alias("properties")).alias("f"), "dataset")


def read_feature_collections(spark: SparkSession, paths) -> DataFrame:
    """Features of FeatureCollection files; large files are read by many tasks.

    A collection whose features don't begin with their type is read as a whole,
    by one task.  A feature that holds another one among its properties fails
    with a malformed record.
    """
    files = [r[0] for r in spark.read.format("binaryFile").load(paths).select("path").collect()]
    by_opening: dict[str | None, list[str]] = {}
    for path in files:
        by_opening.setdefault(_opening(spark, path), []).append(path)
    whole = by_opening.pop(None, [])
    parts = [_cut_collections(spark, own, opening) for opening, own in by_opening.items()]
    if whole or not parts:
        documents = spark.read.schema(COLLECTION_SCHEMA).option("multiLine", True).json(whole or paths)
        parts.append(documents.select(F.explode("features").alias("f"), dataset_from_path(F.input_file_name()).alias("dataset")))
    return reduce(DataFrame.unionByName, [_flatten(p) for p in parts])
