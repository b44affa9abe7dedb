"""A store folder: datasets, indexes, pyramids and the catalogue log.

Layout under one root (a folder every executor can reach)::

    <root>/catalogue/            append-only log, the dataset_log schema
    <root>/datasets/<name>/<run>  stored dataset snapshots (Parquet)
    <root>/indexed/<run>/data     features partitioned by dataset and pid
    <root>/indexed/<run>/partitions  the partition table with partials
    <root>/pyramid/               tiles partitioned by dataset and z

Writers put a new snapshot in a fresh folder and only then append the
catalogue row that points at it, so a reader never sees a half-written
dataset and a failed run leaves the previous snapshot in place.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.scan import rank_by_key

LOG_SCHEMA = ("seq bigint, ts timestamp_ntz, filename string, filetype string, filesource string, "
              "filestatus string, summary_status string")


def catalogue_path(root: str) -> str:
    return f"{root.rstrip('/')}/catalogue"


def new_run_id() -> str:
    """Folder name for one run: sorts by creation time, unique across writers."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def remove_snapshot(spark: SparkSession, path: str) -> None:
    """Remove a snapshot folder that the caller's own run has written and since replaced."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def read_catalogue(spark: SparkSession, root: str) -> DataFrame:
    path = catalogue_path(root)
    if not _path_exists(spark, path):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def adopt_log(spark: SparkSession, root: str, log: DataFrame) -> None:
    """Start a store's catalogue from an existing log."""
    log.select(*[c.split()[0] for c in LOG_SCHEMA.split(", ")]).write.mode("append").parquet(catalogue_path(root))


def append_catalogue(spark: SparkSession, root: str, rows: DataFrame) -> None:
    """Append catalogue rows (filename, filetype, filesource, filestatus,
    summary_status); seq and ts are assigned here, later writes get higher seq.

    The batch is numbered by name and status in range slices, so many tasks
    share the numbering and the writing of a large one.
    """
    base = time.time_ns() // 1000 * 1024
    numbered = rank_by_key(rows, [], F.struct("filename", "filestatus"), "_place")
    out = numbered.select(
        (F.lit(base) + F.col("_place") + 1).cast("bigint").alias("seq"),
        F.localtimestamp().cast("timestamp_ntz").alias("ts"),
        "filename", "filetype", "filesource", "filestatus", "summary_status")
    out.write.mode("append").parquet(catalogue_path(root))


def catalogue_rows(names: DataFrame, status: str, summary_status: str = "not_summarized",
                   filetype: str = "parquet", source_col: str | None = None) -> DataFrame:
    return names.select(
        F.col("filename"), F.lit(filetype).alias("filetype"),
        (F.col(source_col) if source_col else F.lit(None).cast("string")).alias("filesource"),
        F.lit(status).cast("string").alias("filestatus"),
        F.lit(summary_status).cast("string").alias("summary_status"))
