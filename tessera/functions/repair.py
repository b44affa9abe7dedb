"""Mending geometries: unusable vertices and parts go, rings are closed, longitudes come back into range."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.geometry import LINE_TYPES, POLYGON_TYPES, is_finite
from tessera.functions.ring_sql import RING_AREA
from tessera.tables import GEOM_TYPE

#: Keeps the rings of four vertices and more whose shell stays.  The first ring and clockwise ones are shells, others holes of the shell before.
_USABLE_RINGS = f"""aggregate(_parts,
  named_struct('kept', slice(_parts, 1, 0), 'first', true, 'shell', false),
  (a, r) -> named_struct(
    'kept', if(size(r) >= 4 AND (a.first OR {RING_AREA} < 0 OR a.shell), concat(a.kept, array(r)), a.kept),
    'first', false,
    'shell', if(a.first OR {RING_AREA} < 0, size(r) >= 4, a.shell))).kept"""


def mend(features: DataFrame) -> DataFrame:
    """Replace ``geom`` by its mended form and add ``outcome``: 'unchanged', 'repaired' or 'empty'.

    In this order: vertices with a coordinate that is null or not finite, or a
    latitude beyond 90, go; open rings get their first vertex again at the end;
    lines of fewer than 2 vertices, rings of fewer than 4 and parts without
    any go, and holes go with their shell; the longitudes shift by full circles
    so that the middle of the feature lies in [-180, 180).  Type and order of
    parts and vertices stay.  Nothing left, or a null geometry, gives null.
    Mending twice gives the same as mending once.
    """
    geom, ring = F.col("geom"), F.col("geom.type").isin(*POLYGON_TYPES)
    good = lambda p: F.coalesce(is_finite(p["x"]) & is_finite(p["y"]) & (F.abs(p["y"]) <= 90), F.lit(False))
    closed = lambda r: F.when(F.get(r, 0) != F.element_at(r, -1), F.concat(r, F.slice(r, 1, 1))).otherwise(r)
    least = F.when(F.col("geom.type").isin(*LINE_TYPES), 2).otherwise(1)
    usable = F.filter("_parts", lambda r: F.size(r) >= F.col("_least"))
    xs = F.transform(F.flatten("_parts"), lambda p: p["x"])
    # Each step is a column of its own: Spark evaluates it once a row, not once a vertex.
    steps = (features.withColumn("_parts", F.transform(geom["parts"], lambda r: F.filter(r, good))).withColumn("_least", least)
             .withColumn("_parts", F.when(ring, F.transform("_parts", lambda r: F.when(F.size(r) > 0, closed(r)).otherwise(r))).otherwise(F.col("_parts")))
             .withColumn("_parts", F.when(ring, F.expr(_USABLE_RINGS)).otherwise(usable))
             .withColumn("_xs", xs)
             .withColumn("_shift", 360.0 * F.floor(((F.array_min("_xs") + F.array_max("_xs")) / 2 + 180) / 360)))
    moved = F.transform("_parts", lambda r: F.transform(r, lambda p: F.struct((p["x"] - F.col("_shift")).alias("x"), p["y"].alias("y"))))
    left = F.coalesce(F.size("_xs"), F.lit(0)) > 0
    made = F.struct(geom["type"].alias("type"), F.when(F.col("_shift") == 0, F.col("_parts")).otherwise(moved).alias("parts")).cast(GEOM_TYPE)
    return (steps.withColumn("_geom", F.when(left, made))
            .withColumn("outcome", F.when(F.col("_geom").isNull(), "empty").when(F.col("_geom") == geom, "unchanged").otherwise("repaired"))
            .withColumn("geom", F.col("_geom")).drop("_parts", "_least", "_xs", "_shift", "_geom"))
