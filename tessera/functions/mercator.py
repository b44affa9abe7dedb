"""Web-mercator projection and XYZ tile arithmetic as column expressions.

Unit square: u = (lon + 180) / 360, v = (1 - ln(tan(phi) + 1/cos(phi)) / pi) / 2
with phi = radians(lat); v grows southward.  Tile (z, tx, ty) covers
[tx/2^z, (tx+1)/2^z] x [ty/2^z, (ty+1)/2^z].  A 256x256 tile's pixel is the
tile address at level z + 8.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.geometry import _col, is_finite

# Latitude limit of the square web-mercator world.
MAX_LAT = 85.05112878
# Sphere radius of EPSG:3857, metres.
EARTH_RADIUS = 6378137.0
TILE_SIZE = 256
MAX_LEVEL = 19


def merc_u(lon) -> Column:
    return (_col(lon) + F.lit(180.0)) / F.lit(360.0)


def merc_v(lat) -> Column:
    phi = F.radians(_col(lat))
    return (F.lit(1.0) - F.log(F.tan(phi) + F.lit(1.0) / F.cos(phi)) / F.lit(math.pi)) / F.lit(2.0)


def in_mercator_range(lon, lat) -> Column:
    lon, lat = _col(lon), _col(lat)
    return (is_finite(lon) & is_finite(lat) & (lon >= -180.0) & (lon <= 180.0)
            & (F.abs(lat) <= F.lit(MAX_LAT)))


def clamp(c, lo, hi) -> Column:
    return F.least(F.greatest(_col(c), F.lit(lo) if not isinstance(lo, Column) else lo),
                   F.lit(hi) if not isinstance(hi, Column) else hi)


def tile_index(unit, z) -> Column:
    """floor(unit * 2^z) clamped to [0, 2^z - 1]; ``z`` may be a column."""
    scale = F.pow(F.lit(2.0), _col(z) if not isinstance(z, int) else F.lit(z))
    top = scale.cast("bigint") - F.lit(1)
    return F.least(F.greatest(F.floor(_col(unit) * scale), F.lit(0).cast("bigint")), top)


def tile_id(z, tx, ty) -> Column:
    """Pack (z, tx, ty) into one long: z * 2^52 + tx * 2^26 + ty."""
    zc = F.lit(z).cast("bigint") if isinstance(z, int) else _col(z).cast("bigint")
    return F.shiftleft(zc, 52).bitwiseOR(F.shiftleft(_col(tx), 26)).bitwiseOR(_col(ty))


def inverse_lon(x_metres) -> Column:
    return F.degrees(_col(x_metres) / F.lit(EARTH_RADIUS))


def inverse_lat(y_metres) -> Column:
    return F.degrees(F.lit(2.0) * F.atan(F.exp(_col(y_metres) / F.lit(EARTH_RADIUS))) - F.lit(math.pi / 2))


def tile_bounds_unit(z, tx, ty) -> dict[str, Column]:
    """Unit-square bounds of a tile."""
    scale = F.pow(F.lit(2.0), _col(z))
    return {"u0": _col(tx) / scale, "u1": (_col(tx) + 1) / scale,
            "v0": _col(ty) / scale, "v1": (_col(ty) + 1) / scale}
