"""Great-circle distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, cos, radians, sin, sqrt

from tillhouse.functions.columns import ColumnOrName

# The Earth's radius in miles, and conversion factors from miles to each supported unit.
EARTH_RADIUS_MILES = 3961
UNITS_PER_MILE = {"mi": 1.0, "km": 1.60934}


def haversine_distance(
    lat1: ColumnOrName,
    lon1: ColumnOrName,
    lat2: ColumnOrName,
    lon2: ColumnOrName,
    unit: str = "mi",
) -> Column:
    """Return the distance between two points given in degrees, or null if any coordinate is null."""
    if unit not in UNITS_PER_MILE:
        raise ValueError(f"unit must be one of {sorted(UNITS_PER_MILE)}, not {unit!r}")
    lat1_rad, lon1_rad, lat2_rad, lon2_rad = map(radians, (lat1, lon1, lat2, lon2))
    hav_angle = _haversine(lat2_rad - lat1_rad) + cos(lat1_rad) * cos(
        lat2_rad
    ) * _haversine(lon2_rad - lon1_rad)
    # Floating-point error can push the value just outside [0, 1]; using atan2 with abs avoids NaN.
    central_angle = 2 * atan2(sqrt(F.abs(hav_angle)), sqrt(F.abs(1 - hav_angle)))
    return central_angle * EARTH_RADIUS_MILES * UNITS_PER_MILE[unit]


def _haversine(angle: Column) -> Column:
    return sin(angle / 2) ** 2
