"""Text tables with a WKT geometry column: one record per line, fields apart by tabs.

Backslash, tab and line breaks inside a field are written as ``\\\\``, ``\\t``,
``\\n`` and ``\\r``, null as ``\\N``.  A line is always a whole record, so large
tables split across tasks when read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.wkt import TO_WKT

ESCAPES = {"\t": "\\t", "\n": "\\n", "\r": "\\r"}
NULL = "\\N"
FIELDS = ("fid", "name", "wkt")


def escaped(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for char, code in ESCAPES.items():
        text = F.replace(text, F.lit(char), F.lit(code))
    return F.coalesce(text, F.lit(NULL))


def write_wkt_tables(features: DataFrame, folder: str) -> None:
    """Write ``fid, name, wkt`` of every row, a sub-folder ``dataset=<name>`` for each dataset."""
    rows = features.select("dataset", F.col("fid").cast("string").alias("fid"), "name", F.col("geom").alias("g")).withColumn("wkt", F.expr(TO_WKT))
    rows.select("dataset", F.concat_ws("\t", *(escaped(F.col(c)) for c in FIELDS)).alias("value")).write.partitionBy("dataset").text(folder)
