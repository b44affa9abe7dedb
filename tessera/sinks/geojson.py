"""GeoJSON out: one Feature text per row, as lines or as FeatureCollection files.

The Feature text is built with column expressions (``to_json`` of typed
structs), so encoding runs in the JVM.  Polygon rings are grouped under
their clockwise shell: a clockwise ring starts a new polygon, the rings after
it are its holes.  Non-finite coordinates are written as null (JSON has no
NaN).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.geometry import is_finite

JSON_OPTIONS = {"ignoreNullFields": "false"}


def _coord(p) -> Column:
    return F.array(F.when(is_finite(p["x"]), p["x"]), F.when(is_finite(p["y"]), p["y"]))


def _line(part) -> Column:
    return F.transform(part, _coord)


def ring_is_clockwise(ring) -> Column:
    """Negative shoelace sum = clockwise (x east, y north)."""
    n = F.size(ring)
    twice = F.aggregate(F.sequence(F.lit(0), F.greatest(n - 2, F.lit(0))), F.lit(0.0),
                        lambda acc, i: acc + F.get(ring, i)["x"] * F.get(ring, i + 1)["y"]
                        - F.get(ring, i + 1)["x"] * F.get(ring, i)["y"])
    return F.when(n >= 2, twice < 0).otherwise(F.lit(False))


def with_ring_groups(df: DataFrame, geom: str = "geom") -> DataFrame:
    """Add ``_grp``: for each ring, the number of clockwise rings up to it (its polygon).

    Built once per row as its own column, so the grouping below never
    re-derives ring orientation.
    """
    parts = F.col(geom)["parts"]
    n = F.size(parts)
    cw = df.withColumn("_cw", F.transform(parts, ring_is_clockwise))
    idx = F.sequence(F.lit(0), n - 1)
    group = F.transform(idx, lambda i: F.size(F.filter(F.slice(F.col("_cw"), 1, i + 1), lambda f: f)))
    return cw.withColumn("_grp", F.when(n > 0, group)).drop("_cw")


def _polygons(parts) -> Column:
    """Rings grouped into polygons by ``_grp``: each clockwise ring opens a new polygon."""
    n = F.size(parts)
    idx = F.sequence(F.lit(0), n - 1)
    grp = F.col("_grp")
    polys = F.transform(F.array_distinct(grp), lambda g: F.transform(
        F.filter(idx, lambda i: F.get(grp, i) == g), lambda i: _line(F.get(parts, i))))
    return F.when(n > 0, polys).otherwise(F.array().cast("array<array<array<array<double>>>>"))


def geometry_json(geom: str = "geom") -> Column:
    g = F.col(geom)
    t = g["type"]
    parts = g["parts"]

    def obj(coords: Column) -> Column:
        return F.to_json(F.struct(t.alias("type"), coords.alias("coordinates")), JSON_OPTIONS)

    return (F.when(g.isNull(), F.lit("null"))
            .when((t == "Point") & (F.size(F.flatten(parts)) == 0), obj(F.array().cast("array<double>")))
            .when(t == "Point", obj(_coord(F.get(F.get(parts, 0), 0))))
            .when(t == "MultiPoint", obj(F.transform(F.flatten(parts), _coord)))
            .when((t == "LineString") & (F.size(parts) == 0), obj(F.array().cast("array<array<double>>")))
            .when(t == "LineString", obj(_line(F.get(parts, 0))))
            .when(t.isin("MultiLineString", "Polygon"), obj(F.transform(parts, _line)))
            .when(t == "MultiPolygon", obj(_polygons(parts)))
            .otherwise(F.lit("null")))


PROPERTY_COLUMNS = ("fid", "src_file", "rec_no", "name", "kind", "code", "measure", "active",
                    "updated_at", "note")


def properties_json(columns=PROPERTY_COLUMNS) -> Column:
    fields = []
    for c in columns:
        if c == "updated_at":
            fields.append(F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias(c))
        elif c == "measure":
            fields.append(F.when(is_finite(c), F.col(c)).alias(c))
        else:
            fields.append(F.col(c))
    return F.to_json(F.struct(*fields), JSON_OPTIONS)


def feature_json(geom: str = "geom", columns=PROPERTY_COLUMNS) -> Column:
    """The row as a GeoJSON Feature text (the frame must carry ``with_ring_groups``)."""
    return F.concat(F.lit('{"type":"Feature","geometry":'), geometry_json(geom),
                    F.lit(',"properties":'), properties_json(columns), F.lit("}"))


def to_geojson(df: DataFrame) -> DataFrame:
    """fid and the Feature text of every row, repeats kept."""
    return with_ring_groups(df).select("fid", feature_json().alias("json"))


def write_geojson_lines(df: DataFrame, path: str, by: str | None = "dataset") -> None:
    """One text file per output part, one Feature per line (partitioned by ``by``)."""
    out = with_ring_groups(df).select(*([by] if by else []), feature_json().alias("value"))
    w = out.write.mode("overwrite")
    if by:
        w = w.partitionBy(by)
    w.text(path)


def write_feature_collections(df: DataFrame, path: str, by: str = "dataset") -> None:
    """One FeatureCollection file per value of ``by`` (the format is one document per file).

    Rows of a value go to one writer task and stream out in fid order; the
    first feature is found with an aggregate, so no task holds a whole
    collection in memory.
    """
    feats = with_ring_groups(df).select(by, F.struct("fid", F.coalesce("rec_no", F.lit(0)).alias("rec"),
                                   F.monotonically_increasing_id().alias("row")).alias("_k"),
                      feature_json().alias("_j"))
    first = feats.groupBy(by).agg(F.min("_k").alias("_first"))
    body = feats.join(first, by).select(
        by, F.lit(1).alias("_o"), "_k",
        F.when(F.col("_k") == F.col("_first"), F.col("_j"))
        .otherwise(F.concat(F.lit(","), F.col("_j"))).alias("value"))
    names = df.select(by).distinct()
    none = F.lit(None).cast("struct<fid:bigint,rec:int,row:bigint>")
    head = names.select(by, F.lit(0).alias("_o"), none.alias("_k"),
                        F.lit('{"type":"FeatureCollection","features":[').alias("value"))
    tail = names.select(by, F.lit(2).alias("_o"), none.alias("_k"), F.lit("]}").alias("value"))
    lines = head.unionByName(body).unionByName(tail)
    # The parts are already dealt by ``by``, each in pieces of its own; dealing by a hash of it brings them together.
    (lines.repartition(F.xxhash64(by)).sortWithinPartitions(by, "_o", "_k")
     .select(by, "value").write.mode("overwrite").partitionBy(by).text(path))
