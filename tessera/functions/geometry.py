"""Column expressions over the feature layout.

``geom`` is ``struct<type string, parts array<array<struct<x double, y double>>>>``.
A part is one point group, one line or one ring.  A feature's box is the
min/max of its *finite* vertex x and, separately, of its finite vertex y; a
feature with no finite vertex has a null box.  Everything here is a
JVM-side expression; higher-order functions run once, when the flat box
columns are materialised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BOX_COLUMNS = ("xmin", "ymin", "xmax", "ymax")

# Geometry families: a dataset keeps to one of them.
POINT_TYPES = ("Point", "MultiPoint")
LINE_TYPES = ("LineString", "MultiLineString")
POLYGON_TYPES = ("Polygon", "MultiPolygon")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c) -> Column:
    """True for a finite double; false for NaN, +-Infinity; null for null."""
    return F.abs(_col(c)) < F.lit(float("inf"))


def vertices(geom="geom") -> Column:
    """All vertices of a geometry, parts flattened in order."""
    return F.flatten(_col(geom)["parts"])


def finite_values(geom, axis: str) -> Column:
    return F.filter(F.transform(vertices(geom), lambda p: p[axis]), lambda v: is_finite(v))


def box_exprs(geom="geom") -> dict[str, Column]:
    """xmin, ymin, xmax, ymax from the finite vertices of ``geom``."""
    xs = finite_values(geom, "x")
    ys = finite_values(geom, "y")
    return {
        "xmin": F.array_min(xs),
        "ymin": F.array_min(ys),
        "xmax": F.array_max(xs),
        "ymax": F.array_max(ys),
    }


def npoints_expr(geom="geom") -> Column:
    """Every vertex of every part, closing vertices included; 0 when null or empty."""
    return F.coalesce(F.array_size(vertices(geom)), F.lit(0)).cast("int")


def with_box(df: DataFrame, geom: str = "geom") -> DataFrame:
    """Add the flat box columns and ``npoints`` unless the frame already has them.

    The finite x and y lists are built once per row (their own columns) and
    each feeds both its min and its max.
    """
    if all(c in df.columns for c in BOX_COLUMNS + ("npoints",)):
        return df
    staged = df.withColumns({"_xs": finite_values(geom, "x"), "_ys": finite_values(geom, "y"),
                             "npoints": npoints_expr(geom)})
    return staged.withColumns({
        "xmin": F.array_min("_xs"), "ymin": F.array_min("_ys"),
        "xmax": F.array_max("_xs"), "ymax": F.array_max("_ys")}).drop("_xs", "_ys")


def has_box() -> Column:
    return F.col("xmin").isNotNull() & F.col("ymin").isNotNull()


def centre_x() -> Column:
    return (F.col("xmin") + F.col("xmax")) / 2.0


def centre_y() -> Column:
    return (F.col("ymin") + F.col("ymax")) / 2.0


def point_x(geom="geom") -> Column:
    """x of the single vertex of a Point geometry."""
    return F.get(F.get(_col(geom)["parts"], 0), 0)["x"]


def point_y(geom="geom") -> Column:
    return F.get(F.get(_col(geom)["parts"], 0), 0)["y"]


def make_point(x, y) -> Column:
    """A Point geometry of one part holding one vertex; null unless both are finite."""
    x, y = _col(x), _col(y)
    point = F.struct(
        F.lit("Point").alias("type"),
        F.array(F.array(F.struct(x.cast("double").alias("x"), y.cast("double").alias("y")))).alias("parts"),
    )
    return F.when(is_finite(x) & is_finite(y), point)


def family(type_col) -> Column:
    """'points', 'lines', 'polygons' or null for a geometry type name."""
    t = _col(type_col)
    return (F.when(t.isin(*POINT_TYPES), F.lit("points"))
            .when(t.isin(*LINE_TYPES), F.lit("lines"))
            .when(t.isin(*POLYGON_TYPES), F.lit("polygons")))


def boxes_meet(a: str, b: str) -> Column:
    """Closed intersection of two boxes held in columns ``{a}xmin``... and ``{b}xmin``..."""
    return ((F.col(f"{a}xmin") <= F.col(f"{b}xmax")) & (F.col(f"{b}xmin") <= F.col(f"{a}xmax"))
            & (F.col(f"{a}ymin") <= F.col(f"{b}ymax")) & (F.col(f"{b}ymin") <= F.col(f"{a}ymax")))
