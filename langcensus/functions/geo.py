"""Geospatial expressions over the ``latitude`` and ``longitude`` columns, in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    ceil,
    coalesce,
    col,
    cos,
    floor,
    least,
    lit,
    radians,
    sin,
    when,
)

from langcensus.functions.columns import ColumnLike, as_column

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates() -> Column:
    """Check that both coordinates are non-null and in range."""
    in_range = col("latitude").between(-90, 90) & col("longitude").between(-180, 180)
    return coalesce(in_range, lit(False))


def grid_cell(cell_degrees: float | Column = 1.0) -> list[Column]:
    """Return a point's grid cell indices, ``cell_lat`` and ``cell_lon``, relative to (0, 0).

    The north pole falls in the top row, and longitude 180 wraps to -180.
    """
    latitude = col("latitude")
    longitude = col("longitude")
    lat_index = least(floor(latitude / cell_degrees), ceil(lit(90) / cell_degrees) - 1)
    lon_index = floor(when(longitude == 180, -180).otherwise(longitude) / cell_degrees)
    return [
        lat_index.cast("int").alias("cell_lat"),
        lon_index.cast("int").alias("cell_lon"),
    ]


def unit_vector() -> list[Column]:
    """Convert a point to ``x``, ``y`` and ``z`` on the unit sphere. Equivalent coordinates give identical vectors."""
    latitude = col("latitude")
    longitude = col("longitude")
    canonical_lon = (
        when(F.abs(latitude) == 90, 0).when(longitude == 180, -180).otherwise(longitude)
    )
    lat_rad = radians(latitude)
    lon_rad = radians(canonical_lon)
    return [
        (cos(lat_rad) * cos(lon_rad)).alias("x"),
        (cos(lat_rad) * sin(lon_rad)).alias("y"),
        sin(lat_rad).alias("z"),
    ]


def chord_to_km(chord: ColumnLike) -> Column:
    """Convert the chord length between two unit vectors to a great-circle distance in kilometres."""
    half_chord = as_column(chord) / 2
    return 2 * EARTH_RADIUS_KM * asin(when(half_chord > 1, 1.0).otherwise(half_chord))
