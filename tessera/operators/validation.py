"""Geometry checks and declared-type checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.geometry import LINE_TYPES, POLYGON_TYPES, family, is_finite, vertices

REASONS = ("null_geometry", "empty_geometry", "non_finite", "lat_range", "lon_range",
           "short_line", "short_ring", "unclosed_ring")


def _bad(v):
    return F.isnan(v) | (F.abs(v) == F.lit(float("inf")))


def problems(features: DataFrame) -> DataFrame:
    """Every row with its sorted list of geometry problems (empty when clean)."""
    g = F.col("geom")
    pts = vertices("geom")
    parts = g["parts"]
    is_line = g["type"].isin(*LINE_TYPES)
    is_poly = g["type"].isin(*POLYGON_TYPES)
    checks = {
        "null_geometry": g.isNull(),
        "empty_geometry": g.isNotNull() & (F.coalesce(F.array_size(pts), F.lit(0)) == 0),
        "non_finite": F.exists(pts, lambda p: _bad(p["x"]) | _bad(p["y"])),
        "lat_range": F.exists(pts, lambda p: is_finite(p["y"]) & (F.abs(p["y"]) > 90)),
        "lon_range": F.exists(pts, lambda p: is_finite(p["x"]) & (F.abs(p["x"]) > 180)),
        "short_line": is_line & F.exists(parts, lambda r: F.size(r) < 2),
        "short_ring": is_poly & F.exists(parts, lambda r: F.size(r) < 4),
        "unclosed_ring": is_poly & F.exists(parts, lambda r: (F.size(r) > 0) & (
            (F.get(r, 0)["x"] != F.element_at(r, -1)["x"]) | (F.get(r, 0)["y"] != F.element_at(r, -1)["y"]))),
    }
    flags = F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(name)) for name, c in checks.items()])
    return features.withColumn("reasons", F.array_sort(F.filter(flags, lambda x: x.isNotNull())))


def shape_type_mismatch(features: DataFrame, datasets: DataFrame) -> DataFrame:
    """Distinct fids whose geometry type is outside their dataset's declared family,
    or whose dataset is not declared."""
    f = features.select("fid", "dataset", F.col("geom.type").alias("geom_type"),
                        F.col("geom").isNull().alias("_null")).dropDuplicates(["fid"])
    d = datasets.select("dataset", F.col("shape_type").alias("declared"), F.lit(True).alias("_known"))
    j = f.join(d, "dataset", "left")
    fits = F.col("_null") | (family("geom_type") == family("declared"))
    return (j.where(F.col("_known").isNull() | ~F.coalesce(fits, F.lit(False)))
            .select("fid", "dataset", "geom_type", "declared"))
