"""Edge rows of requests, catalogue stores and geometry measures, with hand-made inputs."""

import math

from pyspark.sql import functions as F
from tessera.jobs import spatial as S
from tessera.plans import store
from tessera.tables import read_table

from table_checks import tables

GEOM = "struct<type string, parts array<array<struct<x double, y double>>>>"


def test_large_batches_of_records_are_numbered_by_many_tasks(spark, scratch):
    names = spark.range(5000).select(F.format_string("n%05d", "id").alias("filename"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        store.append_catalogue(spark, scratch, store.catalogue_rows(names, "deleted"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    log = store.read_catalogue(spark, scratch)
    assert len(log.inputFiles()) > 1
    rows = sorted((r["seq"], r["filename"]) for r in log.collect())
    assert [name for _, name in rows] == [f"n{i:05}" for i in range(5000)] and rows[-1][0] - rows[0][0] == 4999


def measured(geom):
    """Plain sums over edges, each ring seen from its first vertex."""
    parts = [[(p["x"], p["y"]) for p in part or []] for part in (geom["parts"] or [])] if geom else []
    points = [p for part in parts for p in part]
    if not points or any(c is None or not math.isfinite(c) for p in points for c in p):
        return None, None, None, None
    if "Point" in geom["type"]:
        return 0.0, 0.0, math.fsum(p[0] for p in points) / len(points), math.fsum(p[1] for p in points) / len(points)
    area = length = ax = ay = lx = ly = 0.0
    ox, oy = points[0]
    for ring in filter(None, parts):
        if "Polygon" in geom["type"] and ring[0] != ring[-1]:
            ring = [*ring, ring[0]]
        bx, by = ring[0]
        for (x0, y0), (x1, y1) in zip(ring, ring[1:]):
            a = ((x0 - bx) * (y1 - by) - (x1 - bx) * (y0 - by)) / 2
            e = math.hypot(x1 - x0, y1 - y0)
            area, length = area + a, length + e
            ax, ay = ax + a * ((x0 + x1 - 2 * bx) / 3 + bx - ox), ay + a * ((y0 + y1 - 2 * by) / 3 + by - oy)
            lx, ly = lx + e * ((x0 + x1) / 2 - ox), ly + e * ((y0 + y1) / 2 - oy)
    if "Polygon" in geom["type"]:
        return abs(area), length, *((ox + ax / area, oy + ay / area) if area else (None, None))
    return 0.0, length, *((ox + lx / length, oy + ly / length) if length else (None, None))


def test_geometry_measures(spark):
    t = tables("odd")
    want = {r["fid"]: measured(r["geom"]) for r in read_table(spark, t, "features").select("fid", "geom").collect()}
    for r in S.geometry_measures(spark, t).collect():
        for a, b in zip((r["area"], r["length"], r["cx"], r["cy"]), want[r["fid"]]):
            assert (a is None) == (b is None) and (a is None or math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-12)), (r, want[r["fid"]])
