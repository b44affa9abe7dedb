"""Spatial filter, join, containment and lookup jobs over the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.boxes import BOX_PATTERN
from tessera.functions.sql_functions import MEASURES
from tessera.jobs.sql_parts import FEATURE_BOXES
from tessera.operators import containment as C
from tessera.operators import joins as J
from tessera.operators import lookup as L
from tessera.operators import intersects, nearest
from tessera.tables import read_features, read_table

DEFAULT_LEFT = "land_parcels"
DEFAULT_RIGHT = "street_trees"
DEFAULT_BOX = (-10.0, -20.0, 40.0, 50.0)


def geometry_measures(spark: SparkSession, tables: str) -> DataFrame:
    """Area, length, centroid and extent of every feature, in plain degrees."""
    rows = read_features(spark, tables).dropDuplicates(["fid"]).withColumnRenamed("geom", "g")
    return rows.withColumn("m", F.expr(MEASURES)).select("fid", "m.*", "xmin", "ymin", "xmax", "ymax")


def range_filter(spark: SparkSession, tables: str, box=DEFAULT_BOX) -> DataFrame:
    """Rows whose box meets the query box, repeats kept."""
    return J.range_filter(read_features(spark, tables), box)


def box_join(spark: SparkSession, tables: str, left=DEFAULT_LEFT, right=DEFAULT_RIGHT) -> DataFrame:
    """Distinct (left fid, right fid) pairs of two datasets whose boxes meet."""
    return J.box_join(read_features(spark, tables), left, right)


def box_semi(spark: SparkSession, tables: str, left=DEFAULT_LEFT, right=DEFAULT_RIGHT) -> DataFrame:
    """Left features meeting some right box, with the number met."""
    return J.box_semi(read_features(spark, tables), left, right)


def box_anti(spark: SparkSession, tables: str, left=DEFAULT_LEFT, right=DEFAULT_RIGHT) -> DataFrame:
    """Left features meeting no right box."""
    return J.box_anti(read_features(spark, tables), left, right)


def box_left(spark: SparkSession, tables: str, left=DEFAULT_LEFT, right=DEFAULT_RIGHT) -> DataFrame:
    """Left outer box join."""
    return J.box_left(read_features(spark, tables), left, right)


def distance_join(spark: SparkSession, tables: str, a="traffic_incidents", b="street_trees",
                  d: float = 0.0002) -> DataFrame:
    """Point pairs of two datasets within planar distance ``d`` degrees."""
    return J.distance_join(read_features(spark, tables), a, b, d)


def nearest_features(spark: SparkSession, tables: str, a="traffic_incidents", b="street_trees", k: int = 3) -> DataFrame:
    """The ``k`` nearest points of ``b`` for each point of ``a``, at any distance."""
    return nearest.nearest_features(read_table(spark, tables, "features"), a, b, k)


def intersects_join(spark: SparkSession, tables: str, left="road_segments", right="flood_zones") -> DataFrame:
    """Distinct (left fid, right fid) of lines and polygons that share a point."""
    return intersects.intersects_join(read_table(spark, tables, "features"), left, right)


def point_in_polygon(spark: SparkSession, tables: str, points=DEFAULT_RIGHT,
                     polygons=DEFAULT_LEFT) -> DataFrame:
    """(point fid, polygon fid) with the point inside by the even-odd rule."""
    return C.point_in_polygon(read_features(spark, tables), points, polygons)


def points_per_polygon(spark: SparkSession, tables: str, points=DEFAULT_RIGHT,
                       polygons=DEFAULT_LEFT) -> DataFrame:
    """Distinct points inside each polygon, polygons with none included."""
    return C.points_per_polygon(read_features(spark, tables), points, polygons)


def parse_boxes(spark: SparkSession, tables: str) -> DataFrame:
    """Lookup boxes parsed, normalised and split at the date line."""
    return L.parse_boxes(read_table(spark, tables, "meta_requests"))


def box_lookup_all(spark: SparkSession, tables: str) -> DataFrame:
    """Every feature of the asked dataset inside each request box."""
    return L.box_lookup_all(read_table(spark, tables, "meta_requests"), read_features(spark, tables))


def lookup_features(spark: SparkSession, tables: str) -> DataFrame:
    """First feature with an attribute inside each request box, as a text map."""
    return L.lookup_boxes(read_table(spark, tables, "meta_requests"), read_features(spark, tables))


def click_boxes(spark: SparkSession, tables: str) -> DataFrame:
    """Map clicks turned into the degree box three pixels around them."""
    return L.click_boxes(read_table(spark, tables, "map_clicks"))


def click_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """First feature with an attribute around each map click."""
    return L.click_lookup(read_table(spark, tables, "map_clicks"), read_features(spark, tables))


def string_attributes(spark: SparkSession, tables: str) -> DataFrame:
    """Each feature's non-null text and integer attributes as a map."""
    return L.string_attributes(read_table(spark, tables, "features"))


def _side(name: str, dataset: str) -> str:
    return (f"{name} as (select distinct fid, xmin, ymin, xmax, ymax from fb "
            f"where dataset = '{dataset}')")


_BOX_PAIRS = f"""
with {FEATURE_BOXES.strip()},
{_side('l', DEFAULT_LEFT)},
{_side('r', DEFAULT_RIGHT)},
pairs as (
  select distinct l.fid left_fid, r.fid right_fid from l join r
    on l.xmin <= r.xmax and r.xmin <= l.xmax and l.ymin <= r.ymax and r.ymin <= l.ymax
)"""

BOX_PAIRS_SQL = _BOX_PAIRS + "\nselect left_fid, right_fid from pairs"

BOX_SEMI_SQL = _BOX_PAIRS + "\nselect left_fid fid, count(*) n_matches from pairs group by left_fid"

BOX_ANTI_SQL = _BOX_PAIRS + """
select distinct fid from l where fid not in (select left_fid from pairs)"""

BOX_LEFT_SQL = _BOX_PAIRS + """
select l.fid left_fid, p.right_fid from (select distinct fid from l) l
left join pairs p on p.left_fid = l.fid"""

RANGE_FILTER_SQL = f"""
with {FEATURE_BOXES.strip()}
select fid, dataset from fb where xmin <= 40 and xmax >= -10 and ymin <= 50 and ymax >= -20
"""

_POINTS = """
pts as (
  select distinct fid, x, y, dataset from (
    select fid, dataset, geom.parts[1][1].x x, geom.parts[1][1].y y from features
    where geom.type = 'Point') p
  where isfinite(x) and isfinite(y)
)"""

POINT_DISTANCE_PAIRS_SQL = f"""
with {_POINTS.strip()}
select distinct a.fid a_fid, b.fid b_fid
from (select * from pts where dataset = 'traffic_incidents') a
join (select * from pts where dataset = 'street_trees') b
  on (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= 0.0002::double * 0.0002::double
"""

NEAREST_POINTS_SQL = f"""
with {_POINTS.strip()},
one as (select distinct on (fid) * from pts),
far as (select a.fid a_fid, b.fid b_fid, sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) distance
        from one a join one b on a.dataset = 'traffic_incidents' and b.dataset = 'street_trees'),
ranked as (select *, row_number() over (partition by a_fid order by distance, b_fid)::int rank from far)
select a_fid, rank, b_fid, distance from ranked where rank <= 3
"""

#: Every edge against every edge whose box it meets, and every vertex against every ring around it.
SHARED_POINT_PAIRS_SQL = """
with shape as (
  select distinct on (fid) fid, dataset, geom.type like '%Polygon' area, geom.parts parts from features
  where dataset in ('road_segments', 'flood_zones') and (geom.type like '%Polygon' or geom.type like '%LineString')),
part as (select * exclude (parts), unnest(parts) v from shape),
usable as (select * from part where len(v) > 0 and list_bool_and(list_transform(v, lambda p: coalesce(isfinite(p.x) and isfinite(p.y), false)))),
step as (select *, unnest(range(1, len(v) + 1)) i from usable),
edge as (select row_number() over () id, fid, dataset, area, v[i].x x1, v[i].y y1, v[i % len(v) + 1].x x2, v[i % len(v) + 1].y y2, i = len(v) and not area closing from step),
seg as (select *, least(x1, x2) x0, greatest(x1, x2) x9, least(y1, y2) y0, greatest(y1, y2) y9 from edge where not closing),
met as (
  select l.fid l, r.fid r from seg l join seg r on l.dataset = 'road_segments' and r.dataset = 'flood_zones'
    and l.x0 <= r.x9 and r.x0 <= l.x9 and l.y0 <= r.y9 and r.y0 <= l.y9
  where sign((l.x2 - l.x1) * (r.y1 - l.y1) - (l.y2 - l.y1) * (r.x1 - l.x1)) * sign((l.x2 - l.x1) * (r.y2 - l.y1) - (l.y2 - l.y1) * (r.x2 - l.x1)) <= 0
    and sign((r.x2 - r.x1) * (l.y1 - r.y1) - (r.y2 - r.y1) * (l.x1 - r.x1)) * sign((r.x2 - r.x1) * (l.y2 - r.y1) - (r.y2 - r.y1) * (l.x2 - r.x1)) <= 0),
inside as (
  select p.dataset, p.fid, z.fid zone from edge p join seg z on z.area and p.dataset <> z.dataset and (z.y1 > p.y1) <> (z.y2 > p.y1)
    and p.x1 < z.x1 + (z.x2 - z.x1) * (p.y1 - z.y1) / (z.y2 - z.y1)
  group by p.id, p.dataset, p.fid, z.fid having count(*) % 2 = 1)
select l left_fid, r right_fid from met
union select fid, zone from inside where dataset = 'road_segments'
union select zone, fid from inside where dataset = 'flood_zones'
"""

_EVEN_ODD = f"""
with {_POINTS.strip()},
polys as (select distinct on (fid) fid, geom from features
          where dataset = '{DEFAULT_LEFT}' and geom.type in ('Polygon', 'MultiPolygon')),
rings as (select fid, unnest(geom.parts) ring from polys),
okr as (select fid, ring from rings
        where len(ring) > 0 and list_bool_and(list_transform(ring, lambda p: isfinite(p.x) and isfinite(p.y)))),
idx as (select fid, ring, unnest(range(1, len(ring) + 1)) i from okr),
edges as (select fid, ring[i].x x1, ring[i].y y1, ring[i % len(ring) + 1].x x2, ring[i % len(ring) + 1].y y2 from idx),
inside as (
  select p.fid point_fid, e.fid poly_fid
  from (select * from pts where dataset = '{DEFAULT_RIGHT}') p join edges e
    on (e.y1 > p.y) <> (e.y2 > p.y) and p.x < e.x1 + (e.x2 - e.x1) * (p.y - e.y1) / (e.y2 - e.y1)
  group by all having count(*) % 2 = 1
)"""

EVEN_ODD_CONTAINMENT_SQL = _EVEN_ODD + "\nselect point_fid, poly_fid from inside"

POINTS_PER_POLYGON_SQL = _EVEN_ODD + """
select p.fid poly_fid, count(i.point_fid) n_points from polys p
left join inside i on i.poly_fid = p.fid group by p.fid"""

_PIECES = f"""
req as (select distinct on (req_id) req_id, dataset, mbr from meta_requests),
num as (
  select req_id, dataset, mbr,
    try_cast(regexp_extract(mbr, '{BOX_PATTERN}', 1) as double) x1,
    try_cast(regexp_extract(mbr, '{BOX_PATTERN}', 2) as double) y1,
    try_cast(regexp_extract(mbr, '{BOX_PATTERN}', 3) as double) x2,
    try_cast(regexp_extract(mbr, '{BOX_PATTERN}', 4) as double) y2
  from req),
box as (
  select *, regexp_matches(mbr, '{BOX_PATTERN}') and isfinite(x1) and isfinite(y1)
            and isfinite(x2) and isfinite(y2) and x1 <= x2 and y1 <= y2 ok,
         360 * floor((x1 + 180) / 360) k
  from num),
pieces as (
  select req_id, dataset, 0 piece, -180.0::double xmin, y1 ymin, 180.0::double xmax, y2 ymax
    from box where ok and x2 - x1 >= 360
  union all
  select req_id, dataset, 0, x1 - k, y1, least(x2 - k, 180), y2
    from box where ok and x2 - x1 < 360
  union all
  select req_id, dataset, 1, -180, y1, x2 - k - 360, y2
    from box where ok and x2 - x1 < 360 and x2 - k > 180
)"""

PARSED_BOX_PIECES_SQL = f"""
with {_PIECES.strip()}
select req_id, piece::int piece, xmin, ymin, xmax, ymax from pieces
"""

BOX_LOOKUP_ALL_SQL = f"""
with {FEATURE_BOXES.strip()},
{_PIECES.strip()}
select distinct p.req_id, f.fid from pieces p join fb f
  on f.dataset = p.dataset and f.xmin <= p.xmax and p.xmin <= f.xmax and f.ymin <= p.ymax and p.ymin <= f.ymax
"""

FIRST_FEATURE_IN_BOX_SQL = f"""
with {FEATURE_BOXES.strip()},
{_PIECES.strip()},
cand as (
  select * from fb where name is not null or kind is not null or code is not null or measure is not null
     or active is not null or updated_at is not null or note is not null),
hit as (
  select p.req_id, min(f.fid) fid from pieces p join cand f
    on f.dataset = p.dataset and f.xmin <= p.xmax and p.xmin <= f.xmax and f.ymin <= p.ymax and p.ymin <= f.ymax
  group by p.req_id
  union all
  select b.req_id, min(f.fid) from box b join cand f on f.dataset = b.dataset
  where b.mbr is null group by b.req_id),
attrs as (
  select distinct on (fid) fid,
    map_from_entries(list_filter([{{'k': 'name', 'v': name}}, {{'k': 'kind', 'v': kind}},
                                  {{'k': 'code', 'v': code::varchar}}], lambda e: e.v is not null)) attrs
  from cand)
select b.req_id,
  case when b.mbr is not null and not coalesce(b.ok, false) then 'bad_box'
       when h.fid is not null then 'found' else 'none' end status,
  case when b.mbr is not null and not coalesce(b.ok, false) then null else h.fid end fid,
  case when h.fid is not null and not (b.mbr is not null and not coalesce(b.ok, false)) then a.attrs
       else map([]::varchar[], []::varchar[]) end attrs
from box b left join hit h on h.req_id = b.req_id left join attrs a on a.fid = h.fid
"""

CLICK_BOXES_SQL = """
with c as (select distinct on (click_id) click_id, map_x, map_y, resolution from map_clicks)
select click_id,
  degrees((map_x - 3 * resolution) / 6378137.0) xmin,
  degrees(2 * atan(exp((map_y - 3 * resolution) / 6378137.0)) - pi() / 2) ymin,
  degrees((map_x + 3 * resolution) / 6378137.0) xmax,
  degrees(2 * atan(exp((map_y + 3 * resolution) / 6378137.0)) - pi() / 2) ymax
from c
"""

STRING_ATTRIBUTES_SQL = """
select distinct on (fid) fid,
  map_from_entries(list_filter([{'k': 'name', 'v': name}, {'k': 'kind', 'v': kind},
                                {'k': 'code', 'v': code::varchar}], lambda e: e.v is not null)) attrs,
  (name is not null or kind is not null or code is not null or measure is not null
   or active is not null or updated_at is not null or note is not null) has_value
from features
"""


def lookup_hit_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Per dataset: box lookups answered, found, empty and malformed, and the share found."""
    answers = L.lookup_boxes(read_table(spark, tables, "meta_requests"), read_features(spark, tables))
    return L.hit_rate(answers, read_table(spark, tables, "meta_requests"))


LOOKUP_HIT_RATE_SQL = f"""
with a as ({FIRST_FEATURE_IN_BOX_SQL.strip()}),
d as (select distinct on (req_id) req_id, dataset from meta_requests)
select d.dataset, count(*) lookups, count(*) filter (where status = 'found') found,
  count(*) filter (where status = 'none') "none", count(*) filter (where status = 'bad_box') bad_box,
  (count(*) filter (where status = 'found')) / count(*) found_share
from a join d using (req_id) group by d.dataset
"""
