"""Loading an upload folder: find its feature files, tell their formats, store every dataset.

A dataset is a folder directly below the upload folder, with all files at any
depth in it.  Formats are told file by file: shapefile sets and Parquet by their
names, GeoJSON by how a text begins, so that its extension doesn't matter.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.geometry import with_box
from tessera.operators.summary import box_measures, extent_array
from tessera.plans import store
from tessera.plans.lifecycle import INGESTED_COLUMNS
from tessera.session import stored
from tessera.sources.geojson import read_feature_collections, read_geojson_lines
from tessera.sources.shapefile import read_shapefiles
from tessera.tables import FEATURE_SCHEMA

log = logging.getLogger(__name__)

#: Datasets loaded at once; planning a shapefile read takes a Python process on the driver's machine.
PARALLEL_DATASETS = 4
#: Readers of a dataset's files by kind.  The one of shapefile sets finds them in the dataset's folder itself.
READERS = {
    "shapefile": lambda spark, folder, paths: read_shapefiles(spark, folder),
    "geojson": lambda spark, folder, paths: read_geojson_lines(spark, paths),
    "collection": lambda spark, folder, paths: read_feature_collections(spark, paths),
    "parquet": lambda spark, folder, paths: spark.read.schema(FEATURE_SCHEMA).parquet(*paths).where("fid is not null or geom is not null"),
}
#: Files that belong to a .shp file of the same name.
SET_MEMBERS = ("shx", "dbf", "prj", "cpg", "qix", "sbn", "sbx")


def _file() -> Column:
    return F.col("_metadata.file_path").alias("file")


def find_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path, dataset, kind`` of every file below ``folder``.

    ``kind`` is one of :data:`READERS`, 'member' for the other files of a
    shapefile set, or null for files that hold no features.  Files without a
    byte and those whose name starts with ``_`` or ``.`` aren't looked at.
    """
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    root = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(place).toString().rstrip("/")
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).select("path", _file())
    inside = F.substring("path", F.lit(len(root) + 2), F.length("path"))
    named = listed.select("path", "file", F.when(F.contains(inside, F.lit("/")), F.substring_index(inside, "/", 1)).alias("dataset"),
                          F.lower(F.regexp_extract("path", r"\.([^./]*)$", 1)).alias("extension"), F.regexp_replace("path", r"\.[^./]*$", "").alias("stem"))
    files = stored(named, "upload-files")
    sets = files.where("extension = 'shp'").select("stem", F.lit(True).alias("in_set"))
    paths = lambda which: [r[0] for r in files.where(which).select("path").collect()]
    binary = F.col("extension").isin("shp", "parquet", *SET_MEMBERS)
    texts, tables = paths(~binary), paths("extension = 'parquet'")
    nothing = spark.createDataFrame([], "file string, told string")
    # A file's first line tells what it holds; a table holds features if a row has an id or a geometry.
    line = F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id().alias("row")).alias("line")
    begins = (spark.read.text(texts).select(_file(), line, F.substring(F.ltrim("value"), 1, 2000).alias("head")).where("head <> ''")
              .groupBy("file").agg(F.min_by("head", "line").alias("head"))
              .select("file", F.when(~F.startswith("head", F.lit("{")), None).when(F.col("head").rlike(r'"FeatureCollection"|^\{\s*"features"'), "collection")
                      .when(F.col("head").rlike(r'"Feature"'), "geojson").alias("told"))) if texts else nothing
    filled = (spark.read.schema("fid bigint, geom struct<type string>").option("ignoreCorruptFiles", True).parquet(*tables).groupBy(_file())
              .agg(F.when(F.bool_or(F.expr("fid is not null or geom is not null")), "parquet").alias("told"))) if tables else nothing
    told = begins.unionByName(filled).withColumn("seen", F.lit(True))
    kind = (F.when(F.col("extension") == "shp", "shapefile").when(F.col("extension").isin(*SET_MEMBERS) & F.col("in_set"), "member")
            # Nothing could be read of it: loading it will say why.
            .when((F.col("extension") == "parquet") & F.col("seen").isNull(), "parquet").otherwise(F.col("told")))
    return (files.join(sets.distinct(), "stem", "left").join(told, "file", "left")
            .select("path", "dataset", F.when(F.col("dataset").isNotNull(), kind).alias("kind")))


def _load(spark: SparkSession, dataset: str, folder: str, files: list[tuple[str, str]], path: str) -> str | None:
    """Store one dataset; returns its folder, or null if a file can't be read."""
    try:
        rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                      [READERS[kind](spark, folder, [p for k, p in files if k == kind]) for kind in sorted({k for k, _ in files})])
        missing = {c: F.lit(None).cast("bigint") for c in ("fid",) if c not in rows.columns}
        with_box(rows.withColumns(missing | {"dataset": F.lit(dataset)})).select(*INGESTED_COLUMNS).write.parquet(path)
        return path
    except Exception:
        log.exception("dataset %s can't be loaded", dataset)
        return None


def import_folder(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Store every dataset below ``folder``: dataset, format, num_features, num_points, extent.

    Each dataset loads by itself and then gets a catalogue row 'partitioned'
    that points at its new copy.  One with an unreadable file gets 'error', and
    its counts are null.  ``format`` joins several formats by '+'.  Files
    without features are listed under ``<root>/skipped``.
    """
    run = store.new_run_id()
    files = stored(find_files(spark, folder), "upload-kinds")
    files.where("kind is null").select("path", "dataset").write.parquet(f"{root.rstrip('/')}/skipped/{run}")
    held: dict[str, list[tuple[str, str]]] = {}
    for r in files.where("kind <> 'member'").collect():
        held.setdefault(r["dataset"], []).append((r["kind"], r["path"]))
    if not held:
        return spark.createDataFrame([], "dataset string, format string, num_features bigint, num_points bigint, extent array<double>")
    with ThreadPoolExecutor(PARALLEL_DATASETS) as pool:
        places = list(pool.map(lambda i, name: _load(spark, name, f"{folder.rstrip('/')}/{name}", held[name], f"{root.rstrip('/')}/datasets/import-{run}/{i:06d}"), range(len(held)), held))
    formats = {name: "+".join(sorted({"geojson" if k == "collection" else k for k, _ in own})) for name, own in held.items()}
    found = spark.createDataFrame([(name, formats[name], place) for name, place in zip(held, places)], "dataset string, format string, place string")
    for status, which in (("partitioned", "place is not null"), ("error", "place is null")):
        rows = found.where(which).withColumnRenamed("dataset", "filename")
        if not rows.isEmpty():
            store.append_catalogue(spark, root, store.catalogue_rows(rows, status, source_col="place"))
    good = [p for p in places if p]
    if not good:
        return found.selectExpr("dataset", "format", "CAST(NULL AS BIGINT) num_features", "CAST(NULL AS BIGINT) num_points", "CAST(NULL AS ARRAY<DOUBLE>) extent")
    sums = spark.read.parquet(*good).groupBy("dataset").agg(*box_measures()).select("dataset", "num_features", "num_points", extent_array().alias("extent"))
    none = F.col("place").isNotNull()
    return found.join(sums, "dataset", "left").select(
        "dataset", "format", *(F.when(none, F.coalesce(c, F.lit(0))).cast("bigint").alias(c) for c in ("num_features", "num_points")),
        F.when(none, F.coalesce("extent", F.array().cast("array<double>"))).alias("extent"))
