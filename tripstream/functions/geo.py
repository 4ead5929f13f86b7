"""City geofence, grid cells, planar distance and heading as column expressions.

The city is the box lon -74.05..-73.7, lat 40.5..41.0.  It is divided into a
grid of 250 columns by 400 rows of 0.0014 x 0.00125 degrees, numbered from
the north-west corner: ``cell = x + 250 * y``.  Coordinates are stored as
32-bit floats and every comparison and grid computation widens them to
double first, so a stored ``-73.7f`` (= -73.69999694...) lies outside.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Box:
    lon_west: float
    lon_east: float
    lat_south: float
    lat_north: float


# City bounds: west/east longitude and south/north latitude, inclusive.
CITY_BOX = Box(lon_west=-74.05, lon_east=-73.7, lat_south=40.5, lat_north=41.0)

# Grid: western edge 74.05 W, northern edge 41.0 N, cell size in degrees, cells per row.
GRID_LON_ORIGIN = 74.05
GRID_LAT_ORIGIN = 41.0
CELL_DEG_LON = 0.0014
CELL_DEG_LAT = 0.00125
CELLS_PER_ROW = 250

# Kilometres per degree in the planar distance formula.
KM_PER_DEGREE = 110.25


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def in_box(lon, lat, box: Box = CITY_BOX) -> Column:
    """True when the point lies in ``box`` (inclusive); null or NaN is outside."""
    lo, la = _c(lon).cast("double"), _c(lat).cast("double")
    inside = (
        lo.between(box.lon_west, box.lon_east)
        & la.between(box.lat_south, box.lat_north)
        & _finite(lo)
        & _finite(la)
    )
    return F.coalesce(inside, F.lit(False))


def ride_in_box(box: Box = CITY_BOX, prefix: str = "") -> Column:
    """Both endpoints of a ride row lie in ``box``."""
    return in_box(f"{prefix}start_lon", f"{prefix}start_lat", box) & in_box(
        f"{prefix}end_lon", f"{prefix}end_lat", box
    )


def ride_in_range(box: Box = CITY_BOX) -> Column:
    """Same rides as :func:`ride_in_box`, for filters on stored rows: plain ranges reach the file scan."""
    lon, lat = (box.lon_west, box.lon_east), (box.lat_south, box.lat_north)
    return (F.col("start_lon").between(*lon) & F.col("start_lat").between(*lat)
            & F.col("end_lon").between(*lon) & F.col("end_lat").between(*lat))


def grid_x(lon) -> Column:
    return F.floor((F.lit(GRID_LON_ORIGIN) - F.abs(_c(lon).cast("double"))) / CELL_DEG_LON)


def grid_y(lat) -> Column:
    return F.floor((F.lit(GRID_LAT_ORIGIN) - _c(lat).cast("double")) / CELL_DEG_LAT)


def grid_cell(lon, lat) -> Column:
    """Grid cell number of a point; null for a null or NaN coordinate.

    There is no bounds check: points outside the city alias other cells or
    give negative numbers, so filter with :func:`in_box` first when that matters.
    """
    lo, la = _c(lon).cast("double"), _c(lat).cast("double")
    cell = (grid_x(lo) + F.lit(CELLS_PER_ROW) * grid_y(la)).cast("int")
    return F.when(_finite(lo) & _finite(la), cell)


def cell_center_lon(cell) -> Column:
    x = F.pmod(_c(cell), F.lit(CELLS_PER_ROW))
    return (-(F.lit(GRID_LON_ORIGIN) - x * CELL_DEG_LON - CELL_DEG_LON / 2)).cast("float")


def cell_center_lat(cell) -> Column:
    y = F.floor(_c(cell) / CELLS_PER_ROW)
    return (F.lit(GRID_LAT_ORIGIN) - y * CELL_DEG_LAT - CELL_DEG_LAT / 2).cast("float")


def _float_diff(a, b) -> Column:
    """a - b evaluated in 32-bit float, then widened to double."""
    return (_c(a).cast("float") - _c(b).cast("float")).cast("double")


def planar_distance_km(lon1, lat1, lon2, lat2, corrected: bool = False) -> Column:
    """Planar distance ``110.25 * sqrt(dlat^2 + (dlon * cos(lat2))^2)`` in km.

    With ``corrected=False`` the cosine takes the latitude's degree number as
    radians (the legacy formula the labs use); ``corrected=True`` converts
    degrees to radians first.  Null coordinates give null, NaN gives NaN.
    """
    a = _float_diff(lat1, lat2)
    d = _float_diff(lon1, lon2)
    lat = _c(lat2).cast("double")
    cos_lat = F.cos(F.radians(lat)) if corrected else F.cos(lat)
    b = d * cos_lat
    return F.lit(KM_PER_DEGREE) * F.sqrt(a * a + b * b)


def _is_negative_zero(x: Column) -> Column:
    return (x == 0) & x.cast("string").startswith("-")


def heading(lon1, lat1, lon2, lat2, corrected: bool = False) -> Column:
    """Whole-degree heading ``trunc(degrees(atan2(dlat, b))) + 179``.

    ``dlat = lat2 - lat1`` and ``dlon = lon2 - lon1`` in float; legacy mode uses
    ``b = dlon * cos(lat1)`` with the degree number as radians, the corrected
    compass uses ``b = -(dlon * cos(radians(lat1)))`` (0 east, 90 south,
    180 west, 270 north).  Signed zeros follow IEEE ``atan2``, so a ride that
    does not move has heading 359.  Null or NaN coordinates give null.
    """
    a = _float_diff(lat2, lat1)
    d = _float_diff(lon2, lon1)
    lat = _c(lat1).cast("double")
    if corrected:
        b = -(d * F.cos(F.radians(lat)))
    else:
        b = d * F.cos(lat)
    angle = F.degrees(F.atan2(a, b))
    # Spark's atan2 folds -0.0 into +0.0; restore IEEE results for the four
    # signed-zero corners: atan2(+0,+0)=0, atan2(+0,-0)=pi, atan2(-0,+0)=-0, atan2(-0,-0)=-pi.
    both_zero = (a == 0) & (b == 0)
    zero_angle = F.when(_is_negative_zero(b), F.when(_is_negative_zero(a), -180.0).otherwise(180.0)).otherwise(0.0)
    angle = F.when(both_zero, zero_angle).otherwise(angle)
    valid = _finite(a) & _finite(b)
    return F.when(valid, angle.cast("int") + F.lit(179))
