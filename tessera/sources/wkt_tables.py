"""Reading the text tables of :mod:`tessera.sinks.wkt_tables`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.wkt import FROM_WKT
from tessera.sinks.wkt_tables import ESCAPES, FIELDS, NULL


def unescaped(field: Column) -> Column:
    """The text of a field.  Escaped backslashes part it first, so what stands behind one isn't taken for a code."""
    def plain(part: Column) -> Column:
        for char, code in ESCAPES.items():
            part = F.replace(part, F.lit(code), F.lit(char))
        return part

    return F.when(field != NULL, F.array_join(F.transform(F.split(field, r"\\\\", -1), plain), "\\"))


def read_wkt_tables(spark: SparkSession, folder: str) -> DataFrame:
    """``dataset, fid, name, wkt, geom``: every record, its geometry parsed.  Text that is no WKT gives a null geometry."""
    lines = spark.read.schema("value string, dataset string").text(folder, lineSep="\n")
    fields = lines.select("dataset", F.split("value", "\t", -1).alias("f"))
    rows = fields.select("dataset", *(unescaped(F.get("f", i)).alias(name) for i, name in enumerate(FIELDS)))
    return rows.select("dataset", F.col("fid").try_cast("bigint").alias("fid"), "name", "wkt", F.col("wkt").alias("t")).withColumn("geom", F.expr(FROM_WKT)).drop("t")
