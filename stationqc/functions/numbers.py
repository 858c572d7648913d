"""Strict numeric parsing of logger text, and arithmetic helpers shared by reports.

A field is valid if, after trimming spaces, it is a finite number in ASCII digits with an optional
sign, decimal point and exponent. Spark's casts also accept `NaN`, `7.5f`, `0x1p3` and tabs.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMERIC_CSV_CHARS = "0123456789+., -"


def parse_double(text: Column) -> Column:
    """Parse a field as DOUBLE, or return null if it is invalid."""
    number = _mask_invalid_chars(text).try_cast("double")
    return F.when(F.abs(number) < math.inf, number)


def parse_double_array(line: Column, num_fields: int) -> Column:
    """Parse a CSV line like `parse_double`. Only the first `num_fields` elements are reliable."""

    def cast_fields(text: Column) -> Column:
        return F.split(text, ",", num_fields + 1).try_cast("array<double>")

    # Fast path: most lines have no letters and are too short to overflow, so a cast is enough.
    is_safe_to_cast = line.rlike(rf"\A[{_NUMERIC_CSV_CHARS}]*+\z") & (
        F.octet_length(line) <= 300
    )
    # Slow path: an overflowing field parses as Infinity, which a second parsing pass rejects.
    normalized_line = F.array_join(
        cast_fields(_mask_invalid_chars(line)).cast("array<string>"), ",", "?"
    )
    return cast_fields(
        F.when(is_safe_to_cast, line).otherwise(_mask_invalid_chars(normalized_line))
    )


def whole_int(number: Column) -> Column:
    """Cast to INT, or return null if the number has a fractional part or overflows."""
    return F.when(number == F.rint(number), number.try_cast("int"))


def parse_exact_long(number: Column, text: Column) -> Column:
    """Return the number parsed from `text` as an exact BIGINT, or null if not representable."""
    decimal_value = F.trim(text).try_cast("decimal(38, 18)")
    exact_long = F.when(decimal_value % 1 == 0, decimal_value.try_cast("bigint"))
    return F.when(F.abs(number) >= 2**53, exact_long).when(
        number == F.rint(number), number.cast("bigint")
    )


def round_half_even(number: Column, decimals: int) -> Column:
    """Round half to even, after removing floating-point noise beyond nine decimal places."""
    return F.bround(F.round(number, 9), decimals)


def exceeds_limit(deviation: Column, limit: Column | float) -> Column:
    """Check whether the absolute deviation, rounded to six decimals, is strictly above `limit`."""
    # Rounding needs a decimal conversion, so short-circuit on the many small deviations first.
    abs_deviation = F.abs(deviation)
    return (abs_deviation > limit - 1e-6) & (F.round(abs_deviation, 6) > limit)


def clamp(number: Column, lower: float, upper: float) -> Column:
    """Clamp the number to [lower, upper], preserving nulls."""
    return F.when(number < lower, lower).when(number > upper, upper).otherwise(number)


def bit_mask(position: Column) -> Column:
    """Return a BIGINT with only the bit at `position` set."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)


def median_of_sorted(values: Column) -> Column:
    """Return the median of a sorted array, or null if it is empty."""
    size = F.size(values)
    lower, upper = (F.get(values, F.floor(n / 2).cast("int")) for n in (size - 1, size))
    return (lower + upper) / 2


def weighted_mean(values: Column, weights: Column) -> Column:
    """Aggregate function: return the weighted mean of `values`, which must be non-null."""
    return F.sum(values * weights) / F.sum(weights)


def total(values: Column | str) -> Column:
    """Aggregate function: return the sum of the non-null values, or 0 if there are none."""
    return F.coalesce(F.sum(values), F.lit(0))


def _mask_invalid_chars(text: Column) -> Column:
    """Replace characters that are invalid in numeric CSV with `?`, so the field fails to cast."""
    return F.regexp_replace(text, f"[^eE{_NUMERIC_CSV_CHARS}]+", "?")
