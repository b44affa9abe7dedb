"""FeatureCollection files cut at feature boundaries, on made-up documents."""

import json

import pytest

from tessera.sinks.geojson import write_feature_collections
from tessera.sources.geojson import read_feature_collections


def feature(i, name, **extra):
    return {"type": "Feature", "geometry": {"type": "Point", "coordinates": [i, 0.5]}, "properties": {"fid": i, "name": name, **extra}}


@pytest.mark.parametrize("spelling", [{"separators": (",", ":")}, {}, {"indent": 2}])
def test_one_document_is_read_by_many_tasks(spark, tmp_path, spelling):
    # Made up: names that look like the start of a feature, or hold line breaks and brackets.
    names = ['{"type":"Feature"', '{"type": "Feature", "x"', "Feature", "]}", "a\nb", "é世", None, ""]
    rows = [feature(i, names[i % len(names)]) for i in range(4000)]
    path = tmp_path / "one.geojson"
    path.write_text(json.dumps({"type": "FeatureCollection", "name": "x", "features": rows, "crs": {"type": "name", "list": [{}]}}, ensure_ascii=False, **spelling), "utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        read = read_feature_collections(spark, str(path))
        got = {r["fid"]: r for r in read.collect()}
        assert read.rdd.getNumPartitions() > 5
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert {i: r["name"] for i, r in got.items()} == {r["properties"]["fid"]: r["properties"]["name"] for r in rows}
    assert all(r["geom"]["parts"][0][0]["x"] == i and r["dataset"] == "one" for i, r in got.items())


def test_other_orders_and_empty_collections(spark, tmp_path):
    turned = [{"properties": f["properties"], "type": "Feature", "geometry": f["geometry"]} for f in (feature(1, "a"), feature(2, "b"))]
    (tmp_path / "turned.json").write_text(json.dumps({"type": "FeatureCollection", "features": turned}))
    (tmp_path / "empty.json").write_text('{"type":"FeatureCollection","features":[]}')
    (tmp_path / "usual.json").write_text(json.dumps({"features": [feature(3, "c"), {**feature(4, "d"), "geometry": None}], "type": "FeatureCollection"}))
    got = {r["fid"]: (r["dataset"], r["name"], r["geom"] is None) for r in read_feature_collections(spark, str(tmp_path)).collect()}
    assert got == {1: ("turned", "a", False), 2: ("turned", "b", False), 3: ("usual", "c", False), 4: ("usual", "d", True)}


def test_a_large_collection_is_one_document(spark, tmp_path):
    rows = spark.range(3000).selectExpr(
        "id AS fid", "concat('d', id % 3) AS dataset", "'f' AS src_file", "cast(id AS int) AS rec_no",
        "named_struct('type', 'Point', 'parts', array(array(named_struct('x', cast(id % 90 AS double), 'y', 0.5D)))) AS geom",
        "repeat('n', 200) AS name", "'k' AS kind", "1 AS code", "0.5D AS measure", "true AS active", "timestamp_ntz'2026-01-01' AS updated_at", "'' AS note")
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "2000", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1000",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "3000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in small}
    for k, v in small.items():
        spark.conf.set(k, v)
    try:
        write_feature_collections(rows, str(tmp_path / "out"))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    documents = [json.loads(f.read_text()) for f in (tmp_path / "out").glob("dataset=*/*.txt")]
    assert sorted(len(d["features"]) for d in documents) == [1000, 1000, 1000]
    assert read_feature_collections(spark, str(tmp_path / "out")).count() == 3000
