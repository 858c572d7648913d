"""Quality checks that classify a single value as a sentinel, out of range or valid.

`limits` is an inclusive (min, max) pair, or None for a measure without a range check.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationqc.config import MISSING, NOT_COLLECTED, SENTINELS

Limits = tuple[float, float] | tuple[Column, Column] | None

FLAG_MISSING = "M"
FLAG_NOT_COLLECTED = "N"
FLAG_OUT_OF_RANGE = "R"
FLAG_GOOD = "G"


def is_sentinel(value: Column) -> Column:
    """Check whether the value is exactly -999 or -888. Returns null for null input."""
    return value.isin(*SENTINELS)


def is_out_of_range(value: Column, limits: Limits) -> Column:
    """Check whether the value is outside the limits and is not a sentinel."""
    if limits is None:
        return F.lit(False)
    return ~value.between(*limits) & ~is_sentinel(value)


def is_valid(value: Column, limits: tuple[float, float] | None) -> Column:
    """Check whether the value is in range and is not a sentinel. Returns null for null input."""
    if limits is None:
        return ~is_sentinel(value)
    in_range = value.between(*limits)
    return in_range if limits[0] > max(SENTINELS) else in_range & ~is_sentinel(value)


def valid_or_null(value: Column, limits: tuple[float, float] | None) -> Column:
    """Return the value if it is valid, otherwise null."""
    return F.when(is_valid(value, limits), value)


def valid_or_sentinel(value: Column, limits: tuple[float, float] | None) -> Column:
    """Return the value if it is valid or -888, otherwise -999."""
    return F.when(is_valid(value, limits) | (value == NOT_COLLECTED), value).otherwise(
        MISSING
    )


def missing_if_out_of_range(value: Column, limits: Limits) -> Column:
    """Replace out-of-range values with -999."""
    return F.when(is_out_of_range(value, limits), MISSING).otherwise(value)


def quality_flag(value: Column, limits: Limits) -> Column:
    """Return a one-letter flag: missing (including null), not collected, out of range or good."""
    return (
        F.when(value.isNull() | (value == MISSING), FLAG_MISSING)
        .when(value == NOT_COLLECTED, FLAG_NOT_COLLECTED)
        .when(F.lit(True) if limits is None else value.between(*limits), FLAG_GOOD)
        .otherwise(FLAG_OUT_OF_RANGE)
    )


def match_sentinel(value: Column, tolerance: float = 1e-6) -> Column:
    """Return the sentinel that matches the value within floating-point tolerance, or null."""
    return F.coalesce(
        *(
            F.when(F.abs(value - sentinel) <= tolerance, sentinel)
            for sentinel in SENTINELS
        )
    )
