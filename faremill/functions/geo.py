"""Great-circle distances between geographic coordinates."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_DIAMETER_MILES = 7918.0


def great_circle_miles(
    origin: Sequence[Column | str], destination: Sequence[Column | str]
) -> Column:
    """Return the distance in miles between two (latitude, longitude) points in degrees, or 0 if any value is null."""
    from_latitude, from_longitude = map(F.radians, origin)
    to_latitude, to_longitude = map(F.radians, destination)
    latitude_term = _haversine(to_latitude - from_latitude)
    longitude_term = (
        F.cos(from_latitude)
        * F.cos(to_latitude)
        * _haversine(to_longitude - from_longitude)
    )
    # ``greatest`` turns null into 0, and the clamp keeps rounding errors inside the domain of ``asin``.
    clamped_haversine = F.least(
        F.greatest(latitude_term + longitude_term, F.lit(0.0)), F.lit(1.0)
    )
    return EARTH_DIAMETER_MILES * F.asin(F.sqrt(clamped_haversine))


def _haversine(angle: Column) -> Column:
    return F.pow(F.sin(angle / 2), 2)
