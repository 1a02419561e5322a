"""Great-circle distance calculations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_MILES = 3958.8


def great_circle_miles(
    latitude_a: str, longitude_a: str, latitude_b: str, longitude_b: str
) -> Column:
    """Compute the haversine distance in miles between two points, given coordinate columns in degrees."""
    haversine = F.expr(f"""
        pow(sin(radians({latitude_b} - {latitude_a}) / 2), 2)
        + cos(radians({latitude_a})) * cos(radians({latitude_b}))
            * pow(sin(radians({longitude_b} - {longitude_a}) / 2), 2)
        """)
    # Clamp to 1: for antipodal points, floating-point error can push the sum above 1 and make asin return NaN.
    return (
        2
        * EARTH_RADIUS_MILES
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )
