"""Pairs of lines and polygons that really share a point, not only their boxes.

Two shapes share a point if an edge of one meets an edge of the other, or if
one lies inside the other.  Edges are joined with edges on grid cells, so a
shape of many vertices is never held in one row nor compared as a whole.  If no
edges meet, each part of a shape is inside a polygon or outside with all its
vertices, so one vertex of every part is enough for the second test.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.geometry import LINE_TYPES, POLYGON_TYPES, is_finite
from tessera.operators.containment import points_inside
from tessera.operators.joins import box_pairs

_ENDS = ("x1", "y1", "x2", "y2")


def shapes(features: DataFrame, dataset: str) -> DataFrame:
    """Distinct line and polygon features with a usable part; parts with a coordinate that is null or not finite are left out."""
    usable = F.filter("geom.parts", lambda part: (F.size(part) > 0) & F.coalesce(
        F.forall(part, lambda p: is_finite(p["x"]) & is_finite(p["y"])), F.lit(False)))
    rows = features.where((F.col("dataset") == dataset) & F.col("geom.type").isin(*LINE_TYPES, *POLYGON_TYPES)).dropDuplicates(["fid"])
    return rows.select("fid", F.col("geom.type").isin(*POLYGON_TYPES).alias("is_polygon"), usable.alias("parts")).where(F.size("parts") > 0)


def edges(rows: DataFrame) -> DataFrame:
    """Every edge with its box: fid, x1, y1, x2, y2, xmin, ymin, xmax, ymax.  Open rings are closed; a lone vertex is an edge of no length."""
    parts = rows.select("fid", "is_polygon", F.explode("parts").alias("part"))
    after = F.slice("part", F.lit(2), F.size("part"))
    ring = F.concat(after, F.slice("part", 1, 1))
    ends = parts.select("fid", F.inline(F.arrays_zip(F.col("part").alias("p"), F.when(F.col("is_polygon") | (F.size("part") == 1), ring).otherwise(after).alias("q"))))
    flat = ends.where("q is not null").select("fid", *(F.col(f"{v}.{c}").alias(f"{c}{i}") for i, v in ((1, "p"), (2, "q")) for c in "xy"))
    return flat.select("*", *(f(f"{c}1", f"{c}2").alias(f"{c}{name}") for name, f in (("min", F.least), ("max", F.greatest)) for c in "xy"))


def _side(a: str, b: str, p: str) -> Column:
    """On which side of the line through edge ends ``a`` and ``b`` the point ``p`` lies: the sign of the result."""
    x, y = (lambda v: F.col(v.format("x"))), (lambda v: F.col(v.format("y")))
    return (x(b) - x(a)) * (y(p) - y(a)) - (y(b) - y(a)) * (x(p) - x(a))


def _edges_meet() -> Column:
    """Neither edge has both ends on one side of the other; their boxes are known to meet."""
    l1, l2, r1, r2 = "l_{}1", "l_{}2", "r_{}1", "r_{}2"
    parted = lambda a, b, p, q: F.signum(_side(a, b, p)) * F.signum(_side(a, b, q)) <= 0
    return parted(l1, l2, r1, r2) & parted(r1, r2, l1, l2)


def _inside(rows: DataFrame, polygons: DataFrame) -> DataFrame:
    """(fid, polygon fid) for each part of ``rows`` whose first vertex lies inside a polygon."""
    first = rows.select("fid", F.posexplode("parts").alias("part", "p")).select(
        F.struct("fid", "part").alias("fid"), F.col("p")[0]["x"].alias("x"), F.col("p")[0]["y"].alias("y"))
    values = lambda c: F.transform(F.flatten("parts"), lambda p: p[c])
    boxed = (polygons.where("is_polygon").withColumns({"_x": values("x"), "_y": values("y")})
             .select("fid", F.struct("parts").alias("geom"), *(f(f"_{c}").alias(f"{c}{name}") for name, f in (("min", F.array_min), ("max", F.array_max)) for c in "xy")))
    return points_inside(first, boxed).select(F.col("point_fid.fid").alias("fid"), "poly_fid")


def intersects_join(features: DataFrame, left: str, right: str) -> DataFrame:
    """Distinct (left_fid, right_fid) of line and polygon features that share a point, borders included.

    Coordinates are plain degrees, longitudes don't wrap.  A shape inside a
    hole of a polygon doesn't share a point with it.
    """
    l, r = shapes(features, left), shapes(features, right)
    met = box_pairs(edges(l), edges(r), "fid", "fid", left_cols=_ENDS, right_cols=_ENDS).where(_edges_meet())
    pairs = (met.select(F.col("l_fid").alias("left_fid"), F.col("r_fid").alias("right_fid"))
             .unionByName(_inside(l, r).toDF("left_fid", "right_fid"))
             .unionByName(_inside(r, l).toDF("right_fid", "left_fid")))
    return pairs.distinct()
