"""Finding places near each other with equality joins.

A place on the globe is a point in three-dimensional space, where two places are
never farther apart than along the surface. Space is cut into cubes, so a place
looks only into the few cubes that its reach touches. This holds everywhere, also
at the poles and across the 180th meridian, where degrees would need exceptions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance of two places given in degrees."""
    north = F.sin(F.radians(lat_b - lat_a) / 2)
    east = F.sin(F.radians(lon_b - lon_a) / 2)
    square = north * north + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * east * east
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(square), F.lit(1.0)))


def _axes(lat: Column, lon: Column) -> list[Column]:
    """The place in kilometres from the centre of the earth."""
    around = F.cos(F.radians(lat)) * EARTH_RADIUS_KM
    return [around * F.cos(F.radians(lon)), around * F.sin(F.radians(lon)), F.sin(F.radians(lat)) * EARTH_RADIUS_KM]


def home_cell(lat: Column, lon: Column, size_km: float) -> Column:
    """The cube that holds a place, as an array of three numbers."""
    return F.array(*[F.floor(axis / size_km) for axis in _axes(lat, lon)])


def cells_within(lat: Column, lon: Column, reach_km: float, size_km: float) -> Column:
    """All cubes that hold places up to ``reach_km`` away, as an array."""
    # The metre allows for rounding; what lies outside the reach is left to
    # the exact distance.
    reach = reach_km + 0.001
    x, y, z = (F.sequence(F.floor((axis - reach) / size_km), F.floor((axis + reach) / size_km)) for axis in _axes(lat, lon))
    plane = F.flatten(F.transform(x, lambda i: F.transform(y, lambda j: F.array(i, j))))
    return F.flatten(F.transform(plane, lambda ij: F.transform(z, lambda k: F.concat(ij, F.array(k)))))
