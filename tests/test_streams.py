import os

from pyspark.sql import functions as F

from tessera.jobs import spatial as S
from tessera.jobs import streams as J
from tessera.streaming import lookups as LS
from tessera.streaming import status as SS
from tessera.tables import read_features, read_table

from table_checks import assert_same_rows, spark_rows, tables


def _split(spark, t, name, folder, parts, order_col):
    # The log cut into several files (later seq first for some), to stream in batches.
    df = read_table(spark, t, name)
    cut = df.withColumn("_b", F.abs(F.xxhash64(order_col)) % parts)
    for b in range(parts):
        cut.where(F.col("_b") == b).drop("_b").coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}-{b:03d}"))
    return folder


def _flat(folder, name):
    # The table as a folder of parts, beside another table whose name begins the same.
    base = folder + "-flat"
    out = os.path.join(base, f"{name}.parquet")
    os.makedirs(out, exist_ok=True)
    os.makedirs(os.path.join(base, f"{name}_old.parquet"), exist_ok=True)
    for d in sorted(os.listdir(folder)):
        for f in os.listdir(os.path.join(folder, d)):
            if f.endswith(".parquet"):
                os.link(os.path.join(folder, d, f), os.path.join(out, f"{d}-{f}"))
    return base


def test_status_stream_equals_fold_with_restart(spark, scratch):
    t = tables("odd")
    src = _flat(_split(spark, t, "dataset_log", os.path.join(scratch, "src"), 4, "seq"), "dataset_log")
    table, ckpt = os.path.join(scratch, "state"), os.path.join(scratch, "ckpt")
    SS.run_status_stream(spark, src, table, ckpt, files_per_batch=1)
    # A second run over the same source after the first finished changes nothing.
    out = SS.run_status_stream(spark, src, table, ckpt, files_per_batch=1)
    assert_same_rows(out, J.STATUS_FOLD_SQL, t)


def test_request_count_stream_equals_sql(spark, scratch):
    t = tables("odd")
    src = _flat(_split(spark, t, "tile_requests", os.path.join(scratch, "src"), 3, "req_id"), "tile_requests")
    out = SS.run_request_count_stream(spark, src, os.path.join(scratch, "counts"),
                                      os.path.join(scratch, "ckpt"), files_per_batch=1)
    assert_same_rows(out, J.HOURLY_REQUESTS_SQL, t)


def test_lookup_stream_equals_batch_lookup(spark, scratch):
    t = tables("odd")
    src = _flat(_split(spark, t, "meta_requests", os.path.join(scratch, "src"), 3, "ts"), "meta_requests")
    out = LS.run_lookup_stream(spark, src, read_features(spark, t), os.path.join(scratch, "answers"),
                               os.path.join(scratch, "ckpt"), files_per_batch=1)
    want = S.lookup_features(spark, t)
    got_rows = sorted(map(str, spark_rows(out, want.columns)))
    want_rows = sorted(map(str, spark_rows(want)))
    assert got_rows == want_rows
