"""Cells on the globe, by which positions near each other meet in an ordinary join.

The globe is cut into bands of equal height, and each band into as many cells as keep them about
square.  A position lies in one cell; ``covering`` lists all cells within a radius of it, over the
poles and across the antimeridian too.  One side of a join lists its cells and the other has its own.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
_BAND = 1 << 32


def _column(value: Column | float) -> Column:
    return value if isinstance(value, Column) else F.lit(float(value))


def known_position(latitude: str, longitude: str) -> Column:
    """Whether a position is given, with neither part null or NaN."""
    return F.col(latitude).isNotNull() & F.col(longitude).isNotNull() & ~F.isnan(latitude) & ~F.isnan(longitude)


def great_circle_km(lat1, lon1, lat2, lon2) -> Column:
    """Distance of two positions in degrees along the surface of a sphere."""
    lat1, lon1, lat2, lon2 = (F.radians(_column(c)) for c in (lat1, lon1, lat2, lon2))
    h = F.pow(F.sin((lat2 - lat1) / 2), F.lit(2)) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), F.lit(2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def _height(size_km: Column) -> Column:
    """Height of a band in degrees."""
    return F.least(F.lit(180.0), size_km * (180 / math.pi / EARTH_RADIUS_KM))


def _band(latitude: Column, height: Column) -> Column:
    last = F.ceil(180 / height) - 1
    return F.greatest(F.lit(0), F.least(last, F.floor((latitude + 90) / height)))


def _cells(band: Column, height: Column) -> Column:
    """How many cells a band has: by its length where it is longest."""
    south = band * height - 90
    nearest = F.when((south <= 0) & (south + height >= 0), 0.0).otherwise(F.least(F.abs(south), F.abs(south + height)))
    return F.greatest(F.lit(1), F.floor(360 * F.cos(F.radians(nearest)) / height))


def cell(latitude: Column, longitude: Column, size_km: Column | float) -> Column:
    """Number of the cell that holds a position, among cells of about ``size_km``."""
    height = _height(_column(size_km))
    band = _band(latitude, height)
    cells = _cells(band, height)
    return band * _BAND + F.least(cells - 1, F.floor(F.pmod(longitude + 180, F.lit(360.0)) * cells / 360))


def centre(number: Column, size_km: float) -> tuple[Column, Column]:
    """Latitude and longitude of a cell's centre."""
    height = _height(_column(size_km))
    band, at = F.floor(number / _BAND), number % _BAND
    return F.least(F.lit(90.0), (band + 0.5) * height - 90), (at + 0.5) * 360 / _cells(band, height) - 180


def covering(latitude: Column, longitude: Column, radius_km: Column | float, size_km: Column | float) -> Column:
    """Numbers of all cells that have a point within ``radius_km`` of a position."""
    height = _height(_column(size_km))
    # A little more than the radius, so that rounding loses no cell.
    reach = _column(radius_km) * (180 / math.pi / EARTH_RADIUS_KM) * (1 + 1e-9) + 1e-9
    aside = F.when(F.abs(latitude) + reach >= 90, 180.0).otherwise(
        F.degrees(F.asin(F.least(F.lit(1.0), F.sin(F.radians(reach)) / F.cos(F.radians(latitude))))) + 1e-9)

    def in_band(band: Column) -> Column:
        cells = _cells(band, height)
        first, last = (F.floor((longitude + 180 + side) * cells / 360) for side in (-aside, aside))
        found = F.when(last - first + 1 >= cells, F.sequence(F.lit(0).cast("long"), cells - 1)).otherwise(F.sequence(first, last))
        return F.transform(found, lambda at: band * _BAND + F.pmod(at, cells))

    return F.flatten(F.transform(F.sequence(_band(latitude - reach, height), _band(latitude + reach, height)), in_band))
