"""Hot keys: one dataset, cell, request or name holding most rows still gives exact results."""

from pyspark.sql import functions as F
from tessera.operators.scan import rank_by_key

GEOM = "struct<type:string,parts:array<array<struct<x:double,y:double>>>>"


def _points(spark, rows):
    data = [(fid, ds, {"type": "Point", "parts": [[{"x": x, "y": y}]]}, name)
            for fid, ds, x, y, name in rows]
    df = spark.createDataFrame(data, f"fid bigint, dataset string, geom {GEOM}, name string")
    df = df.withColumns({"kind": F.lit(None).cast("string"), "code": F.lit(None).cast("int"),
                         "measure": F.lit(None).cast("double"), "active": F.lit(None).cast("boolean"),
                         "updated_at": F.lit(None).cast("timestamp_ntz"), "note": F.lit(None).cast("string")})
    from tessera.functions.geometry import with_box
    return with_box(df)


def test_rank_by_hot_key_is_exact(spark):
    rows = [("hot", i) for i in range(4000)] + [("cold", i) for i in range(10)]
    df = spark.createDataFrame(rows, "k string, o bigint")
    got = rank_by_key(df, ["k"], "o", "r", slices=9)
    assert got.where("r <> o").count() == 0


def test_null_keys_are_ranked_across_slices(spark):
    rows = [(None, 1, i) for i in range(3000)] + [("cold", None, i) for i in range(3000)]
    got = rank_by_key(spark.createDataFrame(rows, "k string, m int, o bigint"), ["k", "m"], "o", "r", slices=9)
    assert got.count() == 6000 and got.where("r <> o").count() == 0
