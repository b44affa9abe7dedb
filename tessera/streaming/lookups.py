"""Box lookups answered as requests arrive on a stream, each request once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.lookup import lookup_boxes
from tessera.streaming.status import stream_table

META_REQUEST_SCHEMA = "req_id bigint, ts timestamp_ntz, dataset string, mbr string"
ANSWER_SCHEMA = "req_id bigint, status string, fid bigint, attrs map<string,string>"


def run_lookup_stream(spark: SparkSession, source_folder: str, features: DataFrame, answers: str,
                      checkpoint: str, name: str = "meta_requests",
                      files_per_batch: int | None = None) -> DataFrame:
    """Answer each distinct request once; answers land in ``answers/batch=<id>``.

    De-duplication state (keyed by req_id) lives in the checkpoint, so a
    request repeated in a later batch is not answered again; a replayed batch
    overwrites its own folder, so a restart writes no answer twice.
    """
    reqs = stream_table(spark, source_folder, name, META_REQUEST_SCHEMA, files_per_batch)
    fresh = reqs.dropDuplicates(["req_id"])

    def answer(batch: DataFrame, batch_id: int) -> None:
        out = lookup_boxes(batch, features)
        out.write.mode("overwrite").parquet(f"{answers}/batch={batch_id}")

    q = (fresh.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(answer).trigger(availableNow=True).start())
    q.awaitTermination()
    return read_answers(spark, answers)


def read_answers(spark: SparkSession, answers: str) -> DataFrame:
    from tessera.plans.store import _path_exists
    if not _path_exists(spark, answers):
        return spark.createDataFrame([], ANSWER_SCHEMA)
    return spark.read.schema(ANSWER_SCHEMA + ", batch bigint").parquet(answers).drop("batch")
