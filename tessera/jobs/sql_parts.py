"""SQL building blocks shared by the SQL statements that state what the jobs return.

These state, in DuckDB's dialect, the definitions the jobs compute: a
feature's box from its finite vertices, its vertex count, web-mercator
projection and tile-request validity.
"""

# Feature rows with their box (min/max of finite vertex x and y) and vertex count.
FEATURE_BOXES = """
fb as (
  select *,
    list_min(list_filter(list_transform(flatten(geom.parts), lambda p: p.x), lambda v: isfinite(v))) xmin,
    list_min(list_filter(list_transform(flatten(geom.parts), lambda p: p.y), lambda v: isfinite(v))) ymin,
    list_max(list_filter(list_transform(flatten(geom.parts), lambda p: p.x), lambda v: isfinite(v))) xmax,
    list_max(list_filter(list_transform(flatten(geom.parts), lambda p: p.y), lambda v: isfinite(v))) ymax,
    coalesce(len(flatten(geom.parts)), 0) npoints
  from features
)"""

# Point rows inside the mercator world, projected to the unit square.
MERCATOR_POINTS = """
mp as (
  select fid, dataset, (x + 180) / 360 u,
         (1 - ln(tan(radians(y)) + 1 / cos(radians(y))) / pi()) / 2 v
  from (select fid, dataset, geom.parts[1][1].x x, geom.parts[1][1].y y
        from features where geom.type = 'Point') p
  where isfinite(x) and isfinite(y) and x between -180 and 180 and abs(y) <= 85.05112878::double
)"""

# Tile requests parsed; valid when z, x, y are base-10 integer text in range.
TILE_REQUESTS_PARSED = """
tr as (
  select req_id, ts, dataset, zi z, xi x, yi y,
         coalesce(zi between 0 and 19 and xi >= 0 and yi >= 0
                  and xi < (1::bigint << zi::int) and yi < (1::bigint << zi::int), false) valid
  from (select *,
          case when regexp_full_match(z, '-?[0-9]+') then try_cast(z as bigint) end zi,
          case when regexp_full_match(x, '-?[0-9]+') then try_cast(x as bigint) end xi,
          case when regexp_full_match(y, '-?[0-9]+') then try_cast(y as bigint) end yi
        from (select distinct on (req_id) * from tile_requests) d) t
)"""

# Current catalogue record per filename: the log row of highest seq.
CURRENT_RECORDS = """
cur as (
  select filename, filetype, filesource, filestatus, summary_status, seq last_seq, ts status_ts
  from dataset_log
  qualify row_number() over (partition by filename order by seq desc) = 1
)"""
