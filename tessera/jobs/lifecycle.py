"""Dataset life-cycle jobs over a fresh store in the session's checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.jobs.sql_parts import CURRENT_RECORDS, FEATURE_BOXES, MERCATOR_POINTS
from tessera.plans import lifecycle as L
from tessera.session import work_dir
from tessera.tables import read_table


def ingest_dataset(spark: SparkSession, tables: str) -> DataFrame:
    """Every dataset stored in its own folder with box columns and vertex count."""
    return L.ingest(spark, read_table(spark, tables, "features"), work_dir(spark, "store"))


def publish_dataset(spark: SparkSession, tables: str) -> DataFrame:
    """The whole upload flow for every declared dataset, with its final catalogue state."""
    return L.publish(spark, read_table(spark, tables, "datasets"), read_table(spark, tables, "features"),
                     work_dir(spark, "store"))


def repair_dataset(spark: SparkSession, tables: str) -> DataFrame:
    """Every feature with its geometry mended, and what the mending did."""
    return L.repair(spark, read_table(spark, tables, "features"), work_dir(spark, "store"))


def catalogue_merge(spark: SparkSession, tables: str) -> DataFrame:
    """The catalogue table kept current by merging the log in seq batches."""
    return L.merge_log_in_batches(spark, read_table(spark, tables, "dataset_log"), work_dir(spark, "store"))


def tile_counts_incremental(spark: SparkSession, tables: str) -> DataFrame:
    """Point tile counts kept current by merging feature files batch by batch."""
    return L.merge_tile_counts(spark, read_table(spark, tables, "features"), work_dir(spark, "store"))


INGESTED_ROWS_SQL = f"""
with {FEATURE_BOXES.strip()}
select fid, dataset, src_file, rec_no, geom, name, kind, code, measure, active, updated_at, note,
       xmin, ymin, xmax, ymax, npoints::int npoints
from fb
"""

CATALOGUE_TABLE_SQL = f"""
with {CURRENT_RECORDS.strip()}
select filename, filetype, filesource, filestatus, summary_status, last_seq from cur
where filestatus <> 'deleted'
"""

PUBLISHED_STATE_SQL = """
select d.dataset filename, 'indexed' filestatus, 'summarized' summary_status,
       (select count(*) from features f where f.dataset = d.dataset) num_features
from (select distinct dataset from datasets) d
"""

INCREMENTAL_TILE_COUNTS_SQL = f"""
with {MERCATOR_POINTS.strip()},
lv as (select dataset, u, v, z from mp, range(0, 20) r(z))
select dataset, z::int z,
       least(greatest(floor(u * pow(2, z)), 0), pow(2, z) - 1)::bigint tx,
       least(greatest(floor(v * pow(2, z)), 0), pow(2, z) - 1)::bigint ty,
       count(*) n
from lv group by all
"""
