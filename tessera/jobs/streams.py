"""Streaming jobs over the logs, each run until its source is drained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.jobs.sql_parts import CURRENT_RECORDS, TILE_REQUESTS_PARSED
from tessera.session import work_dir
from tessera.streaming import lookups as LS
from tessera.streaming import status as SS
from tessera.tables import read_features


def dataset_status_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Each dataset's current catalogue status, maintained from the log as a stream."""
    wd = work_dir(spark, "status-stream")
    return SS.run_status_stream(spark, tables, f"{wd}/status", f"{wd}/checkpoint")


def tile_request_counts_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Tile requests per dataset and hour, maintained from the request log as a stream."""
    wd = work_dir(spark, "request-stream")
    return SS.run_request_count_stream(spark, tables, f"{wd}/counts", f"{wd}/checkpoint")


def lookup_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Box lookup requests answered once each as they arrive on a stream."""
    wd = work_dir(spark, "lookup-stream")
    return LS.run_lookup_stream(spark, tables, read_features(spark, tables), f"{wd}/answers",
                                f"{wd}/checkpoint")


STATUS_FOLD_SQL = f"""
with {CURRENT_RECORDS.strip()},
n as (select filename, count(distinct seq) n_changes from dataset_log group by filename)
select c.filename, c.filestatus, c.summary_status, c.last_seq, c.status_ts, n.n_changes
from cur c join n using (filename)
"""

HOURLY_REQUESTS_SQL = f"""
with {TILE_REQUESTS_PARSED.strip()}
select dataset, date_trunc('hour', ts) window_start, count(*) requests,
       count(*) filter (where not valid) invalid
from tr group by all
"""
