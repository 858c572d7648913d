"""Quality control of the hourly table: timestamps, range checks and per-cell flags.

The checks work column by column on the wide table, so they add no rows and no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationqc.config import VALID_RANGES, Ranges
from stationqc.functions import readings
from stationqc.functions.clock import (
    make_hour_timestamp,
    date_from_day_of_year,
    interval_start_hour,
)
from stationqc.functions.logic import with_pushdown_barrier
from stationqc.operators.reshape import to_long
from stationqc.operators.selection import filter_not_null
from stationqc.schemas import HOUR_IDS, MEASURES, RECORD_KEY


def derive_timestamp(hourly_df: DataFrame) -> DataFrame:
    """Add `date`, `hour` and `dt`, the start of the hourly interval ending at the record's time.

    Rows with an invalid day or hour are kept with a null `dt`.
    """
    dated_df = hourly_df.withColumn(
        "date",
        with_pushdown_barrier(date_from_day_of_year(F.col("year"), F.col("day"))),
    )
    hour = interval_start_hour(F.col("time"))
    return dated_df.withColumns(
        {"hour": hour, "dt": make_hour_timestamp(F.col("date"), hour)}
    )


def derive_calendar(timestamped_df: DataFrame) -> DataFrame:
    """Replace the logger's record key with the `HOUR_IDS` columns. Requires `derive_timestamp`."""
    other_cols = [
        name for name in timestamped_df.columns if name not in (*RECORD_KEY, *HOUR_IDS)
    ]
    calendar_cols = {
        "month": F.month("date"),
        "day_of_month": F.dayofmonth("date"),
        "day_of_year": F.col("day"),
    }
    return timestamped_df.withColumns(calendar_cols).select(*HOUR_IDS, *other_cols)


def filter_valid_timestamps(hourly_df: DataFrame) -> DataFrame:
    """Add the `derive_timestamp` columns and keep the rows with a valid day and hour."""
    return filter_not_null(derive_timestamp(hourly_df), "dt")


def reset_out_of_range(
    hourly_df: DataFrame, ranges: Ranges = VALID_RANGES
) -> DataFrame:
    """Replace out-of-range readings with -999. Nothing is clamped, and sentinels are preserved."""
    return hourly_df.withColumns(
        {
            name: readings.missing_if_out_of_range(F.col(name), ranges[name])
            for name in ranges
        }
    )


def sentinels_to_null(
    hourly_df: DataFrame, columns: Sequence[str] = MEASURES
) -> DataFrame:
    """Replace -999 and -888 with null."""
    return nullify_invalid_readings(hourly_df, {}, columns)


def nullify_invalid_readings(
    hourly_df: DataFrame,
    ranges: Ranges = VALID_RANGES,
    columns: Sequence[str] = MEASURES,
) -> DataFrame:
    """Replace sentinels and out-of-range readings with null."""
    return hourly_df.withColumns(
        {
            name: readings.valid_or_null(F.col(name), ranges.get(name))
            for name in columns
        }
    )


def build_filtered_table(
    hourly_df: DataFrame, ranges: Ranges = VALID_RANGES
) -> DataFrame:
    """Build the filtered table for analysis, with `HOUR_IDS` columns and invalid values as null."""
    return derive_calendar(
        derive_timestamp(nullify_invalid_readings(hourly_df, ranges))
    )


def build_filtered_sentinel_table(
    hourly_df: DataFrame, ranges: Ranges = VALID_RANGES
) -> DataFrame:
    """Build the filtered table for archiving: -888 is kept and other invalid values become -999."""
    cleaned_cols = {
        name: readings.valid_or_sentinel(F.col(name), ranges.get(name))
        for name in MEASURES
    }
    return derive_calendar(derive_timestamp(hourly_df.withColumns(cleaned_cols)))


def build_quality_flags(
    hourly_df: DataFrame, ranges: Ranges = VALID_RANGES
) -> DataFrame:
    """Return one row per distinct hourly record, with a one-letter `<measure>_flag` per measure."""
    flag_cols = [
        F.substring("flags", position, 1).alias(f"{name}_flag")
        for position, name in enumerate(MEASURES, start=1)
    ]
    return _pack_flags(hourly_df, ranges).select(*RECORD_KEY, *flag_cols)


def monthly_sensor_health(
    hourly_df: DataFrame, ranges: Ranges = VALID_RANGES
) -> DataFrame:
    """Count readings by quality flag for each station, month and range-checked measure.

    `valid_share` is the fraction of collected readings that are valid. `completeness` is the
    fraction of hours in the calendar month that have a valid reading.
    """
    # Each station has few distinct flag combinations, so pre-aggregate them before unpivoting.
    pattern_counts_df = (
        filter_valid_timestamps(_pack_flags(hourly_df, ranges))
        .groupBy("sta", F.last_day("date").alias("month_end"), "flags")
        .count()
        .withColumns(
            {name: F.substring("flags", pos, 1) for pos, name in enumerate(MEASURES, 1)}
        )
    )
    flag_by_count_col = {
        "missing": readings.FLAG_MISSING,
        "not_collected": readings.FLAG_NOT_COLLECTED,
        "out_of_range": readings.FLAG_OUT_OF_RANGE,
        "valid": readings.FLAG_GOOD,
    }
    flag_counts_df = (
        to_long(pattern_counts_df, ["sta", "month_end", "count"])
        .filter(F.col("variable").isin(*ranges))
        .groupBy("sta", "month_end", "variable")
        .agg(
            *(
                F.sum(
                    F.when(F.col("value") == flag, F.col("count")).otherwise(0)
                ).alias(name)
                for name, flag in flag_by_count_col.items()
            )
        )
    )
    collected_count = F.col("missing") + F.col("out_of_range") + F.col("valid")
    return flag_counts_df.select(
        "sta",
        F.year("month_end").alias("year"),
        F.month("month_end").alias("month"),
        "variable",
        *flag_by_count_col,
        F.try_divide("valid", collected_count).alias("valid_share"),
        (F.col("valid") / (24 * F.dayofmonth("month_end"))).alias("completeness"),
    )


def _pack_flags(hourly_df: DataFrame, ranges: Ranges) -> DataFrame:
    """Pack each distinct record's 24 flags into one string, which is far cheaper to shuffle."""
    flag_cols = [
        readings.quality_flag(F.col(name), ranges.get(name)) for name in MEASURES
    ]
    # Concatenate in two steps, or the generated method would be too large for the JVM to compile.
    midpoint = len(flag_cols) // 2
    return (
        hourly_df.withColumn(
            "flags", with_pushdown_barrier(F.concat(*flag_cols[:midpoint]))
        )
        .withColumn(
            "flags", with_pushdown_barrier(F.concat("flags", *flag_cols[midpoint:]))
        )
        .select(*RECORD_KEY, "flags")
        .distinct()
    )
