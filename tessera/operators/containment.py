"""Point-in-polygon by the even-odd rule, as joins over polygon edges.

No polygon is ever held in one row for the test: rings are exploded to
edges, edges to horizontal strips of their polygon, and a candidate
(point, polygon) pair from the box join meets only the edges of the strip
holding the point.  A point is inside when the number of edges with
``(y1 > py) <> (y2 > py)`` and ``px < x1 + (x2 - x1) * (py - y1) / (y2 - y1)``
is odd, counted over all rings of the polygon (holes included).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.geometry import POLYGON_TYPES, is_finite
from tessera.operators.joins import box_pairs, point_rows

# Edges per strip aimed at when cutting a polygon into horizontal strips.
EDGES_PER_STRIP = 16


def polygon_rows(features: DataFrame, dataset: str) -> DataFrame:
    """Distinct Polygon/MultiPolygon fids of a dataset with box and geometry."""
    return (features.where((F.col("dataset") == dataset) & F.col("geom.type").isin(*POLYGON_TYPES))
            .select("fid", "geom", "xmin", "ymin", "xmax", "ymax").dropDuplicates(["fid"]))


def ring_edges(polys: DataFrame) -> DataFrame:
    """(fid, x1, y1, x2, y2) for every ring edge, each ring closed last-to-first.

    Rings holding a non-finite vertex are left out.
    """
    rings = polys.select("fid", F.explode("geom.parts").alias("ring"))
    rings = rings.where(F.forall("ring", lambda p: is_finite(p["x"]) & is_finite(p["y"]))
                        & (F.size("ring") > 0))
    nxt = F.concat(F.slice("ring", 2, F.size("ring")), F.slice("ring", 1, 1))
    e = rings.select("fid", F.explode(F.arrays_zip(F.slice("ring", 1, F.size("ring")), nxt)).alias("e"))
    return e.select("fid", F.col("e.0.x").alias("x1"), F.col("e.0.y").alias("y1"),
                    F.col("e.1.x").alias("x2"), F.col("e.1.y").alias("y2"))


def point_in_polygon(features: DataFrame, points: str, polygons: str) -> DataFrame:
    """Distinct (point fid, polygon fid) with the point inside by even-odd."""
    return points_inside(point_rows(features, points), polygon_rows(features, polygons))


def points_inside(pts: DataFrame, polys: DataFrame) -> DataFrame:
    """(point_fid, poly_fid) of points ``fid, x, y`` inside the rows of :func:`polygon_rows`; ``fid`` is unique in both."""
    pbox = pts.select("fid", "x", "y", F.col("x").alias("xmin"), F.col("y").alias("ymin"),
                      F.col("x").alias("xmax"), F.col("y").alias("ymax"))
    cand = box_pairs(pbox, polys, "fid", "fid", left_cols=("x", "y"))
    edges = ring_edges(polys)
    # Strip layout per polygon: height so that a strip holds about EDGES_PER_STRIP edges.
    layout = (edges.groupBy("fid").agg(F.count(F.lit(1)).alias("n_edges"),
                                       F.min(F.least("y1", "y2")).alias("sy0"),
                                       F.max(F.greatest("y1", "y2")).alias("sy1"))
              .withColumn("n_strips", F.greatest(F.lit(1), F.ceil(F.col("n_edges") / EDGES_PER_STRIP)).cast("int"))
              .withColumn("strip_h", (F.col("sy1") - F.col("sy0")) / F.col("n_strips")))

    def strip_of(y):
        idx = F.when(F.col("strip_h") > 0, F.floor((y - F.col("sy0")) / F.col("strip_h"))).otherwise(F.lit(0))
        return F.least(F.greatest(idx, F.lit(0)), F.col("n_strips") - 1).cast("int")

    e = edges.join(layout, "fid")
    e = (e.withColumn("strip", F.explode(F.sequence(strip_of(F.least("y1", "y2")),
                                                    strip_of(F.greatest("y1", "y2")))))
         .select(F.col("fid").alias("poly_fid"), "strip", "x1", "y1", "x2", "y2"))
    c = (cand.select(F.col("l_fid").alias("point_fid"), F.col("r_fid").alias("poly_fid"),
                     F.col("l_x").alias("px"), F.col("l_y").alias("py"))
         .join(layout.select(F.col("fid").alias("poly_fid"), "sy0", "sy1", "n_strips", "strip_h"),
               "poly_fid")
         .withColumn("strip", strip_of(F.col("py")))
         .select("point_fid", "poly_fid", "px", "py", "strip"))
    spans = (F.col("y1") > F.col("py")) != (F.col("y2") > F.col("py"))
    left_of = (F.col("px") < F.col("x1") + (F.col("x2") - F.col("x1")) * (F.col("py") - F.col("y1"))
               / (F.col("y2") - F.col("y1")))
    crossing = F.when(spans, left_of).otherwise(F.lit(False))
    hits = c.join(e, ["poly_fid", "strip"]).where(crossing)
    return (hits.groupBy("point_fid", "poly_fid").agg(F.count(F.lit(1)).alias("k"))
            .where(F.col("k") % 2 == 1).select("point_fid", "poly_fid"))


def points_per_polygon(features: DataFrame, points: str, polygons: str) -> DataFrame:
    """Every distinct polygon fid with the number of distinct points inside (0 when none)."""
    polys = (features.where((F.col("dataset") == polygons) & F.col("geom.type").isin(*POLYGON_TYPES))
             .select(F.col("fid").alias("poly_fid")).distinct())
    inside = (point_in_polygon(features, points, polygons)
              .groupBy("poly_fid").agg(F.count(F.lit(1)).alias("n")))
    return (polys.join(inside, "poly_fid", "left")
            .select("poly_fid", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_points")))
