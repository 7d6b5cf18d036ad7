"""Bounding boxes, fixed-point coordinates and grid cells."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coordinates are stored as degrees times 10^7 in INT columns.
SCALE = 10_000_000
INT_MIN, INT_MAX = -(2**31), 2**31 - 1
DEFAULT_CELL_SIZE = 0.05
EARTH_RADIUS_M = 6371008.8


@dataclass(frozen=True)
class BBox:
    """A request box in degrees, longitude first. Corners may be given swapped."""

    minlon: float
    minlat: float
    maxlon: float
    maxlat: float

    @property
    def ordered(self) -> tuple[float, float, float, float]:
        """(west, south, east, north) with corners reordered."""
        return (
            min(self.minlon, self.maxlon),
            min(self.minlat, self.maxlat),
            max(self.minlon, self.maxlon),
            max(self.minlat, self.maxlat),
        )

    @property
    def has_nan(self) -> bool:
        return any(math.isnan(v) for v in (self.minlon, self.minlat, self.maxlon, self.maxlat))


# The sample request box of the map call benchmark.
SAMPLE_BOX = BBox(27.61649608612061, 53.85379229563698, 27.671985626220707, 53.886459293813054)


def as_bbox(box) -> BBox:
    if isinstance(box, BBox):
        return box
    return BBox(*[float(v) for v in box])


def decode(fixed: Column | str) -> Column:
    """Fixed point to degrees: a division by 1e7, never a multiplication by 1e-7."""
    c = F.col(fixed) if isinstance(fixed, str) else fixed
    return c / F.lit(1e7)


def _int_bounds(lo: float, hi: float) -> tuple[int, int]:
    """A slightly widened integer range that contains every fixed-point value whose decoded
    double lies in [lo, hi]; used only so the parquet scan can skip row groups."""
    a = math.floor(lo * SCALE) - 1 if math.isfinite(lo) else INT_MIN
    b = math.ceil(hi * SCALE) + 1 if math.isfinite(hi) else INT_MAX
    return max(INT_MIN, min(INT_MAX, a)), max(INT_MIN, min(INT_MAX, b))


def in_box(box: BBox, lat_col: str = "latitude", lon_col: str = "longitude") -> Column:
    """Point-in-box test on fixed-point columns, edges included, corners reordered.

    The integer range is pushed down to the parquet scan; the exact test compares
    the decoded doubles with the box.
    """
    box = as_bbox(box)
    if box.has_nan:
        return F.lit(False)
    w, s, e, n = box.ordered
    lon_lo, lon_hi = _int_bounds(w, e)
    lat_lo, lat_hi = _int_bounds(s, n)
    coarse = F.col(lon_col).between(lon_lo, lon_hi) & F.col(lat_col).between(lat_lo, lat_hi)
    exact = decode(lon_col).between(F.lit(w), F.lit(e)) & decode(lat_col).between(F.lit(s), F.lit(n))
    return coarse & exact


def in_box_columns(
    lat: Column, lon: Column, minlon: Column, minlat: Column, maxlon: Column, maxlat: Column
) -> Column:
    """Point-in-box test against box columns, edges included, corners reordered."""
    return lon.between(F.least(minlon, maxlon), F.greatest(minlon, maxlon)) & lat.between(
        F.least(minlat, maxlat), F.greatest(minlat, maxlat)
    )


def cell_index(degrees: Column, offset: float, size: float) -> Column:
    """Grid cell index floor((degrees + offset) / size), on doubles."""
    return F.floor((degrees + F.lit(offset)) / F.lit(size)).cast("int")


def cell_x(lon_degrees: Column, size: float = DEFAULT_CELL_SIZE) -> Column:
    return cell_index(lon_degrees, 180.0, size)


def cell_y(lat_degrees: Column, size: float = DEFAULT_CELL_SIZE) -> Column:
    return cell_index(lat_degrees, 90.0, size)


def valid_box(minlon: Column, minlat: Column, maxlon: Column, maxlat: Column, check_lon: bool = True) -> Column:
    """Four finite coordinates with latitudes in [-90, 90] (and longitudes in [-180, 180])."""
    cond = F.lit(True)
    for c in (minlon, minlat, maxlon, maxlat):
        cond = cond & c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    cond = cond & minlat.between(-90.0, 90.0) & maxlat.between(-90.0, 90.0)
    if check_lon:
        cond = cond & minlon.between(-180.0, 180.0) & maxlon.between(-180.0, 180.0)
    return F.coalesce(cond, F.lit(False))


def great_circle(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Metres between two points; null if a coordinate is, as before a way's first point."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.when(a < 1, F.sqrt(a)).when(a >= 1, 1.0))
