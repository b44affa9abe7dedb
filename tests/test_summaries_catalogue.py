import pytest
from pyspark.sql import functions as F
from tessera.operators.scan import running_max


def test_running_max_with_hot_key_matches_window(spark):
    # One key holds most rows; the sliced scan must equal a plain window.
    from pyspark.sql import Window
    rows = [("hot", i, (i * 7919) % 1000) for i in range(3000)] + [("k%d" % (i % 5), 10_000 + i, i) for i in range(50)]
    df = spark.createDataFrame(rows, "k string, o bigint, v bigint")
    got = running_max(df, ["k"], "o", "v", "m", slices=7)
    w = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("m", F.max("v").over(w))
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert got.count() == want.count()
