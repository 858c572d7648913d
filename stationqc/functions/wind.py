"""Wind calculations. Speeds are in m/s; directions are where the wind blows from, in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationqc.config import WINDY_THRESHOLD_MPH
from stationqc.functions.numbers import round_half_even

MPH_PER_METRE_PER_SECOND = 2.23694


def to_mph(speed: Column) -> Column:
    """Convert m/s to mph, rounded to two decimals as in reports."""
    return round_half_even(speed * MPH_PER_METRE_PER_SECOND, 2)


def is_windy(gust: Column, threshold_mph: float = WINDY_THRESHOLD_MPH) -> Column:
    """Check whether the gust speed, in rounded mph, is at or above the threshold."""
    # This comparison is pushed down to the Parquet scan, so most rows skip the decimal rounding.
    prefilter = gust >= (threshold_mph - 0.01) / MPH_PER_METRE_PER_SECOND
    return prefilter & (to_mph(gust) >= threshold_mph)


def vector_speed(east: Column, north: Column) -> Column:
    """Return the magnitude of a wind vector."""
    return F.hypot(_snap_to_zero(east), _snap_to_zero(north))


def vector_direction(east: Column, north: Column) -> Column:
    """Return the bearing of a wind vector in [0, 360), or 0 for the zero vector."""
    bearing = F.degrees(F.atan2(_snap_to_zero(east), _snap_to_zero(north)))
    return F.when(bearing < 0, bearing + 360).otherwise(bearing)


def direction_sector(direction: Column, sector_deg: int = 10) -> Column:
    """Round to the nearest multiple of `sector_deg`, with ties rounded down and north as 360."""
    if sector_deg <= 0 or 360 % sector_deg:
        raise ValueError(f"sectors of {sector_deg} degrees do not fill the circle")
    sector_index = F.ceil(direction / sector_deg - 0.5)
    return ((F.pmod(sector_index - 1, F.lit(360 // sector_deg)) + 1) * sector_deg).cast(
        "int"
    )


def _snap_to_zero(component: Column) -> Column:
    # Opposing winds leave floating-point error whose sign would flip the bearing between 0 and 360.
    return F.when(F.abs(component) <= 1e-9, 0.0).otherwise(component)
