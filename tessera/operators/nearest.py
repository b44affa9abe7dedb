"""The nearest points of another dataset, however far away they are.

Both datasets lie in a square that is cut into ever smaller cells.  At each
level a cell of the left side keeps only those cells of the right side that
can hold one of the k nearest: the k nearest lie no further than the least
distance within which cells hold k points for sure, so cells beyond it go.
Once few points are left for a cell, its points are measured against them.

Cells are compared through the boxes of the points in them, and the distances
to these boxes are rounded like those between points, so nothing near is lost
to rounding.  Crowded places only add levels; a left cell never meets more
than a few dozen right ones, wherever they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.joins import point_rows
from tessera.session import stored

#: Right-hand points that may be left for a cell when its points are measured.
FEW = 256
#: Levels of the grid: the first one looked at, those skipped at a time, and the last.
FIRST, STEP, LAST = 3, 2, 29


def _cells(points: DataFrame, level: int, above: int, side: str) -> DataFrame:
    """Occupied cells of a level: their place, the cell of level ``above`` they lie in, number and box of their points."""
    place = [F.shiftright(c, LAST - level).alias(f"{side}{c}") for c in ("cx", "cy")]
    return (points.groupBy(*place)
            .agg(F.count("*").alias(f"{side}n"), F.min("x").alias(f"{side}x0"), F.max("x").alias(f"{side}x1"),
                 F.min("y").alias(f"{side}y0"), F.max("y").alias(f"{side}y1"))
            .withColumns({f"{side}up_{c}": F.shiftright(f"{side}c{c}", level - above) for c in "xy"}))


def _length(dx: Column, dy: Column) -> Column:
    return F.sqrt(dx * dx + dy * dy)


def _narrowed(pairs: DataFrame, need: int) -> DataFrame:
    """Pairs of cells that can hold one of the ``need`` nearest, with the number of points left for each left cell."""
    gap = lambda c: F.greatest(F.col(f"b{c}0") - F.col(f"a{c}1"), F.col(f"a{c}0") - F.col(f"b{c}1"), F.lit(0.0))
    reach = lambda c: F.greatest(F.col(f"b{c}1") - F.col(f"a{c}0"), F.col(f"a{c}1") - F.col(f"b{c}0"))
    cell = Window.partitionBy("acx", "acy")
    by_reach = cell.orderBy("far", "bcx", "bcy").rowsBetween(Window.unboundedPreceding, 0)
    return (pairs.withColumns({"near": _length(gap("x"), gap("y")), "far": _length(reach("x"), reach("y"))})
            .withColumn("sure", F.sum("bn").over(by_reach))
            .withColumn("bound", F.min(F.when(F.col("sure") >= need, F.col("far"))).over(cell))
            .where("bound is null or near <= bound")
            .withColumn("left", F.sum("bn").over(cell))
            .select("acx", "acy", "bcx", "bcy", "left"))


def _measured(a: DataFrame, b: DataFrame, pairs: DataFrame, level: int, k: int, apart: bool) -> DataFrame:
    """The k nearest of every left point whose cell is in ``pairs``."""
    at = lambda points, side: points.withColumns({f"{side}{c}": F.shiftright(c, LAST - level) for c in ("cx", "cy")})
    others = (pairs.join(at(b, "b").select("bcx", "bcy", F.struct("x", "y", "fid").alias("p")), ["bcx", "bcy"])
              .groupBy("acx", "acy").agg(F.collect_list("p").alias("others")))
    rows = at(a, "a").select("acx", "acy", "fid", "x", "y").join(others, ["acx", "acy"])
    if apart:
        rows = rows.withColumn("others", F.filter("others", lambda p: p["fid"] != F.col("fid")))
    ranked = F.transform("others", lambda p: F.struct(_length(F.col("x") - p["x"], F.col("y") - p["y"]).alias("distance"), p["fid"].alias("b_fid")))
    return (rows.select(F.col("fid").alias("a_fid"), F.posexplode(F.slice(F.array_sort(ranked), 1, k)).alias("pos", "b"))
            .select("a_fid", (F.col("pos") + 1).alias("rank"), "b.b_fid", "b.distance"))


def nearest_points(a: DataFrame, b: DataFrame, k: int, apart: bool = False) -> DataFrame:
    """``a_fid, rank, b_fid, distance``: the k nearest points of ``b`` for each point of ``a``.

    Both have ``fid`` (unique), ``x`` and ``y`` (finite).  Distances are planar;
    at equal distance the lower fid comes first.  With fewer than k points in
    ``b`` all are listed.  ``apart`` leaves out pairs of equal fid.
    """
    spark = a.sparkSession
    empty = spark.createDataFrame([], "a_fid bigint, rank int, b_fid bigint, distance double")
    span = a.select("x", "y").unionByName(b.select("x", "y")).agg(*(f(c).cast("double") for c in ("x", "y") for f in (F.min, F.max))).first()
    if span[0] is None:
        return empty
    side = max(span[1] - span[0], span[3] - span[2]) or 1.0
    need = k + apart
    # Of points in the same place only the lowest fids can be among the nearest.
    same_place = Window.partitionBy("x", "y").orderBy("fid")
    b = b.withColumn("place", F.row_number().over(same_place)).where(F.col("place") <= need)
    cell = lambda c, low: F.least(F.floor((F.col(c) - F.lit(low)) / side * (1 << LAST)), F.lit((1 << LAST) - 1)).cast("bigint")
    a, b = (stored(p.select("fid", "x", "y", cell("x", span[0]).alias("cx"), cell("y", span[2]).alias("cy")), "points") for p in (a, b))
    few = max(FEW, 8 * need)
    pairs, above, level, found = spark.range(1).selectExpr(*(f"0L as {s}up_{c}" for s in "ab" for c in "xy")), 0, FIRST, []
    while True:
        both = (pairs.join(_cells(a, level, above, "a"), ["aup_x", "aup_y"]).join(_cells(b, level, above, "b"), ["bup_x", "bup_y"]))
        kept = stored(_narrowed(both, need), "cell-pairs")
        done = kept if level == LAST else kept.where(F.col("left") <= few)
        found.append(_measured(a, b, done, level, k, apart))
        rest = kept.where(F.col("left") > few)
        if level == LAST or rest.isEmpty():
            return reduce(DataFrame.unionByName, found)
        pairs = rest.select(*(F.col(f"{s}c{c}").alias(f"{s}up_{c}") for s in "ab" for c in "xy"))
        above, level = level, min(level + STEP, LAST)


def nearest_features(features: DataFrame, a: str, b: str, k: int = 3) -> DataFrame:
    """The k nearest point features of dataset ``b`` for each point feature of ``a``; no feature is its own neighbour."""
    return nearest_points(point_rows(features, a), point_rows(features, b), k, apart=a == b)
