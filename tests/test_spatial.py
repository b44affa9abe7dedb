import pytest
from tessera.jobs import spatial as S

from table_checks import assert_same_rows, tables


@pytest.mark.parametrize("job,sql", [
    (S.range_filter, S.RANGE_FILTER_SQL),
    (S.box_join, S.BOX_PAIRS_SQL),
    (S.box_semi, S.BOX_SEMI_SQL),
    (S.box_anti, S.BOX_ANTI_SQL),
    (S.box_left, S.BOX_LEFT_SQL),
    (S.distance_join, S.POINT_DISTANCE_PAIRS_SQL),
    (S.point_in_polygon, S.EVEN_ODD_CONTAINMENT_SQL),
    (S.points_per_polygon, S.POINTS_PER_POLYGON_SQL),
    (S.parse_boxes, S.PARSED_BOX_PIECES_SQL),
    (S.box_lookup_all, S.BOX_LOOKUP_ALL_SQL),
    (S.lookup_features, S.FIRST_FEATURE_IN_BOX_SQL),
    (S.click_boxes, S.CLICK_BOXES_SQL),
    (S.string_attributes, S.STRING_ATTRIBUTES_SQL),
    (S.lookup_hit_rate, S.LOOKUP_HIT_RATE_SQL),
])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_spatial_jobs_equal_sql(spark, job, sql, sf):
    df = job(spark, tables(sf))
    names = [c for c in df.columns if c != "mbr"]
    assert_same_rows(df, sql, tables(sf), names=names)


BOX_SCHEMA = "id bigint, xmin double, ymin double, xmax double, ymax double"


def _brute(left, right):
    out = set()
    for a in left:
        for b in right:
            if a[1] <= b[3] and b[1] <= a[3] and a[2] <= b[4] and b[2] <= a[4]:
                out.add((a[0], b[0]))
    return out


def test_click_lookup_matches_lookup_of_box_text(spark):
    t = tables()
    clicks = S.click_lookup(spark, t)
    boxes = S.click_boxes(spark, t)
    assert clicks.count() == boxes.count()
    bad = clicks.where("status = 'bad_box'").select("click_id")
    nulls = boxes.where("xmin is null").select("click_id")
    assert bad.exceptAll(nulls).count() == 0 and nulls.exceptAll(bad).count() == 0
    assert clicks.where("status = 'found'").count() > 0
