"""Continuous jobs over append-only logs, with Structured Streaming.

Each job reads its log as a file stream, keeps its aggregation state and
progress in a checkpoint folder, and writes the rows a micro-batch changed
from ``foreachBatch`` under that batch's id.  The stored table is the latest
row per key across batches, so a batch costs what it changed, and a batch
replayed after a restart overwrites its own folder: nothing is lost or
counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.requests import parsed_tile_requests
from tessera.plans import store

LOG_SCHEMA = store.LOG_SCHEMA
TILE_REQUEST_SCHEMA = "req_id bigint, ts timestamp_ntz, dataset string, z string, x string, y string"


def stream_table(spark: SparkSession, folder: str, name: str, schema: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """``<folder>/<name>.parquet``, one file or a folder of parts, as a stream."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _is_folder(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_versioned(spark: SparkSession, table: str, schema: str, keys: list[str]) -> DataFrame:
    """The current table: per key, the row written by the latest batch (a partial aggregate)."""
    cols = [c.split()[0] for c in schema.split(", ")]
    if not _exists(spark, table):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema + ", batch bigint").parquet(table)
    values = [c for c in cols if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values]).select(*cols)


def upsert_version(batch: DataFrame, batch_id: int, table: str, keys: list[str], schema: str) -> None:
    """Write the batch's changed rows as ``table/batch=<id>``.

    Only changed keys are written, so a batch costs what it changed, not the
    size of the table; a replayed batch overwrites its own folder.  Readers
    take, per key, the row of the latest batch.
    """
    cols = [c.split()[0] for c in schema.split(", ")]
    batch.select(*cols).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")


STATUS_SCHEMA = ("filename string, filestatus string, summary_status string, last_seq bigint, "
                 "status_ts timestamp_ntz, n_changes bigint")


def status_updates(log_stream: DataFrame) -> DataFrame:
    """Per filename: its row of highest seq seen and the number of distinct seqs."""
    rows = log_stream.dropDuplicates(["seq"])
    rec = F.struct("seq", "filestatus", "summary_status", "ts")
    g = rows.groupBy("filename").agg(F.max_by(rec, F.col("seq")).alias("r"),
                                     F.count(F.lit(1)).alias("n_changes"))
    return g.select("filename", F.col("r.filestatus").alias("filestatus"),
                    F.col("r.summary_status").alias("summary_status"), F.col("r.seq").alias("last_seq"),
                    F.col("r.ts").alias("status_ts"), "n_changes")


def run_status_stream(spark: SparkSession, source_folder: str, table: str, checkpoint: str,
                      name: str = "dataset_log", files_per_batch: int | None = None) -> DataFrame:
    """Fold the dataset log into the stored status table until the source is drained."""
    updates = status_updates(stream_table(spark, source_folder, name, LOG_SCHEMA, files_per_batch))
    q = (updates.writeStream.outputMode("update")
         .option("checkpointLocation", checkpoint)
         .foreachBatch(lambda df, i: upsert_version(df, i, table, ["filename"], STATUS_SCHEMA))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return read_versioned(spark, table, STATUS_SCHEMA, ["filename"])


REQUEST_COUNT_SCHEMA = "dataset string, window_start timestamp_ntz, requests bigint, invalid bigint"


def request_count_updates(stream: DataFrame) -> DataFrame:
    """Distinct requests per dataset and hour, and how many of them are invalid.

    No watermark: rows may arrive days late and none is dropped, so every
    window stays updatable; the request de-duplication state is keyed by
    req_id and spread over all tasks.
    """
    p = parsed_tile_requests(stream)
    return (p.groupBy("dataset", F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count(F.when(~F.col("valid"), 1)).alias("invalid")))


def run_request_count_stream(spark: SparkSession, source_folder: str, table: str, checkpoint: str,
                             name: str = "tile_requests", files_per_batch: int | None = None) -> DataFrame:
    updates = request_count_updates(stream_table(spark, source_folder, name, TILE_REQUEST_SCHEMA,
                                                 files_per_batch))
    q = (updates.writeStream.outputMode("update")
         .option("checkpointLocation", checkpoint)
         .foreachBatch(lambda df, i: upsert_version(df, i, table, ["dataset", "window_start"],
                                                    REQUEST_COUNT_SCHEMA))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return read_versioned(spark, table, REQUEST_COUNT_SCHEMA, ["dataset", "window_start"])
