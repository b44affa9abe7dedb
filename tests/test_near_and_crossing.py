"""Nearest points and real intersections, against SQL and brute force on made-up shapes."""

import math
import random

import pytest

from tessera.jobs import spatial as S
from tessera.operators import intersects, nearest
from tessera.tables import GEOM_TYPE

from table_checks import assert_same_rows, tables

POINTS = "fid bigint, x double, y double"


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(S.nearest_features, S.NEAREST_POINTS_SQL), (S.intersects_join, S.SHARED_POINT_PAIRS_SQL)])
def test_jobs_equal_sql(spark, job, sql, sf):
    assert_same_rows(job(spark, tables(sf)), sql, tables(sf), digits=12)


def nearest_by_hand(a, b, k, apart=False):
    return {(f, i + 1, g, d) for f, x, y in a
            for i, (d, g) in enumerate(sorted((math.sqrt((x - u) * (x - u) + (y - v) * (y - v)), g) for g, u, v in b if not (apart and f == g))[:k])}


@pytest.mark.parametrize("few", [256, 4])
def test_sparse_crowded_tied_and_far_points(spark, monkeypatch, few):
    monkeypatch.setattr(nearest, "FEW", few)
    rng = random.Random(1)
    crowd = [(i, 10 + rng.gauss(0, 1e-4), 50 + rng.gauss(0, 1e-4)) for i in range(300)]
    grid = [(1000 + i, float(i % 12), float(i // 12)) for i in range(144)]
    same = [(2000 + i, 3.0, 3.0) for i in range(80)]
    far = [(3000, -179.9, -89.0), (3001, 179.9, 89.0)]
    a, b = far + grid[::7] + same[:5] + crowd[::40] + [(4000, 5.5, 5.5)], crowd + grid + same + far
    frame = lambda rows: spark.createDataFrame(rows, POINTS)
    got = {tuple(r) for r in nearest.nearest_points(frame(a), frame(b), 5).collect()}
    assert got == nearest_by_hand(a, b, 5)
    assert {tuple(r) for r in nearest.nearest_points(frame(b), frame(b), 3, apart=True).collect()} == nearest_by_hand(b, b, 3, True)


def test_fewer_points_than_asked_for(spark):
    one, none = spark.createDataFrame([(1, 0.0, 0.0)], POINTS), spark.createDataFrame([], POINTS)
    assert [tuple(r) for r in nearest.nearest_points(one, spark.createDataFrame([(7, 3.0, 4.0)], POINTS), 3).collect()] == [(1, 1, 7, 5.0)]
    for a, b in ((one, none), (none, one), (none, none)):
        assert nearest.nearest_points(a, b, 3).collect() == []
    assert nearest.nearest_points(one, one, 3, apart=True).collect() == []


def test_left_cells_meet_few_right_ones(spark):
    """A far-away point must not be measured against a whole crowd."""
    crowd = spark.range(20_000).selectExpr("id as fid", "10 + (id % 200) * 1e-5 as x", "50 + (id div 200) * 1e-5 as y")
    seen = []
    measured = nearest._measured
    nearest._measured = lambda a, b, pairs, *rest: seen.append(pairs) or measured(a, b, pairs, *rest)
    try:
        row = nearest.nearest_points(spark.createDataFrame([(1, -170.0, 50.0)], POINTS), crowd, 1).collect()
    finally:
        nearest._measured = measured
    assert len(row) == 1 and max(r["left"] for pairs in seen for r in pairs.collect()) <= nearest.FEW


def ring(x, y, side, clockwise=True):
    out = [(x, y), (x, y + side), (x + side, y + side), (x + side, y), (x, y)]
    return out if clockwise else out[::-1]


def test_touching_holes_and_swapped_sides(spark):
    zones = [(1, "Polygon", [ring(0, 0, 10), ring(3, 3, 4, False)]), (2, "Polygon", [ring(20, 0, 5)[:-1]]), (3, "MultiPolygon", [ring(40, 0, 2), ring(50, 0, 2)]),
             (4, "LineString", [[(-5, 20), (60, 20)]]), (5, "Polygon", [[(0, 30), (math.nan, 31), (1, 31), (0, 30)], ring(5, 30, 1)])]
    roads = [(11, "LineString", [[(1, 1), (2, 2)]]), (12, "LineString", [[(4, 4), (5, 5)]]), (13, "LineString", [[(-1, 5), (11, 5)]]),
             (14, "LineString", [[(10, 10), (12, 12)]]), (15, "LineString", [[(20, 1), (20, 2)]]), (16, "MultiLineString", [[(90, 90), (91, 91)], [(51, 1), (51, 1.5)]]),
             (17, "LineString", [[(0, 20), (0, 25)]]), (18, "Polygon", [ring(-50, -50, 200)]), (19, "LineString", [[(0, 30.5), (0.5, 30.9)]]), (20, "Point", [[(1, 1)]]),
             (21, "LineString", [[(24, 6), (26, 4)]]), (22, "LineString", [[(30, 20), (40, 20)]]), (23, "LineString", [[(1, 1)]])]
    want = {(11, 1), (13, 1), (14, 1), (15, 2), (16, 3), (17, 4), (18, 1), (18, 2), (18, 3), (18, 4), (18, 5), (21, 2), (22, 4), (23, 1)}
    rows = [(f, d, (t, [[(float(x), float(y)) for x, y in p] for p in parts])) for d, shapes in (("zones", zones), ("roads", roads)) for f, t, parts in shapes]
    rows += [rows[0], (30, "roads", None), (31, "roads", ("LineString", []))]
    features = spark.createDataFrame(rows, f"fid bigint, dataset string, geom {GEOM_TYPE}")
    assert {tuple(r) for r in intersects.intersects_join(features, "roads", "zones").collect()} == want
    assert {(b, a) for a, b in intersects.intersects_join(features, "zones", "roads").collect()} == want


def test_crossing_join_has_no_nested_loop(spark):
    plan = S.intersects_join(spark, tables())._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
