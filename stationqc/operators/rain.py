"""Rain events, peak intensities and hourly reconciliation from one-minute gauge records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationqc.config import VALID_RANGES, Ranges
from stationqc.functions.clock import (
    from_epoch_minutes,
    minute_to_hour_start,
    to_epoch_minutes,
    make_minute_timestamp,
)
from stationqc.functions.numbers import total
from stationqc.functions.readings import is_valid
from stationqc.operators.calibration import get_divisor, with_divisors
from stationqc.operators.quality import filter_valid_timestamps
from stationqc.operators.selection import filter_not_null
from stationqc.operators.series import find_runs, assign_overlapping_blocks

PEAK_DURATIONS = (5, 15, 30, 60)

_MINUTES_PER_BLOCK = 14 * 24 * 60


def filter_wet_records(rain_df: DataFrame) -> DataFrame:
    """Return `sta`, `minute_at` and `ppt` for records with a station, valid time and `ppt` > 0."""
    minute_at = make_minute_timestamp(F.col("year"), F.col("day"), F.col("time"))
    timestamped_df = rain_df.filter(F.col("ppt") > 0).select(
        "sta", minute_at.alias("minute_at"), "ppt"
    )
    return filter_not_null(timestamped_df, "sta", "minute_at")


def largest_per_minute(wet: DataFrame) -> DataFrame:
    """Deduplicate by station and minute, keeping the largest logged amount."""
    keys = [name for name in wet.columns if name != "ppt"]
    return wet.groupBy(keys).agg(F.max("ppt").alias("ppt"))


def wet_minutes(rain_df: DataFrame) -> DataFrame:
    """Return one uncalibrated row per station and valid minute with rain."""
    return largest_per_minute(filter_wet_records(rain_df))


def rain_events(
    rain_df: DataFrame, calibrations: DataFrame, max_step_minutes: int = 360
) -> DataFrame:
    """Sessionize each gauge's wet minutes into events, split at gaps over `max_step_minutes`."""
    minutes_df = wet_minutes(rain_df).withColumn("peak", F.col("ppt"))
    events_df = find_runs(
        minutes_df,
        ["sta"],
        to_epoch_minutes(F.col("minute_at")),
        max_step_minutes,
        merge={"ppt": F.sum, "peak": F.max},
        block_size=_MINUTES_PER_BLOCK,
    )
    return with_divisors(events_df, calibrations, spread_by=["run_start"]).select(
        "sta",
        from_epoch_minutes(F.col("run_start")).alias("start_at"),
        from_epoch_minutes(F.col("run_end")).alias("end_at"),
        F.col("run_rows").alias("wet_minutes"),
        (F.col("ppt") / get_divisor("rain")).alias("total_mm"),
        (F.col("peak") / get_divisor("rain")).alias("peak_minute_mm"),
        (F.col("run_start") - F.col("previous_end")).alias("minutes_since_previous"),
    )


def compute_peak_intensities(
    rain_df: DataFrame, durations: Sequence[int] = PEAK_DURATIONS
) -> DataFrame:
    """Find the maximum rolling rainfall total per gauge, duration and year.

    A window belongs to the year in which it ends, and ties go to the earliest window. Amounts are
    uncalibrated.
    """
    minutes_df = wet_minutes(rain_df).withColumn(
        "minute_no", to_epoch_minutes(F.col("minute_at"))
    )
    block_window = Window.partitionBy("sta", "_block").orderBy("minute_no")
    rolling_depths = {
        str(duration): F.sum("ppt").over(block_window.rangeBetween(1 - duration, 0))
        for duration in durations
    }
    depths_df = (
        assign_overlapping_blocks(minutes_df, "minute_no", back=max(durations) - 1)
        .withColumns(rolling_depths)
        .filter("_own")
        .unpivot(["sta", "minute_at"], list(rolling_depths), "duration", "depth")
        .withColumn("depth", F.round("depth", 6))
    )
    peak_sort_key = F.struct(-F.col("depth"), "minute_at")
    return (
        depths_df.groupBy(
            "sta",
            F.year(F.col("minute_at").cast("date")).alias("year"),
            F.col("duration").cast("int").alias("duration_min"),
        )
        .agg(
            F.max("depth").alias("depth_mm"),
            F.min_by("minute_at", peak_sort_key).alias("end_at"),
        )
        .withColumn("mm_per_hour", F.col("depth_mm") * 60 / F.col("duration_min"))
    )


def reconcile_rain(
    rain_df: DataFrame,
    hourly_df: DataFrame,
    calibrations: DataFrame,
    ranges: Ranges = VALID_RANGES,
    tolerance_mm: float = 0.01,
) -> DataFrame:
    """Compare calibrated minute totals with hourly values for hours with rain in either source.

    `status` is no_hourly (missing or invalid), no_minutes, match or mismatch.
    """
    minute_rain_df = wet_minutes(rain_df).select(
        "sta",
        minute_to_hour_start(F.col("minute_at")).alias("dt"),
        F.col("ppt").alias("minute_mm"),
    )
    hourly_rain_df = filter_valid_timestamps(
        hourly_df.filter(is_valid(F.col("ppt"), ranges.get("ppt")))
    ).select("sta", "dt", F.col("ppt").alias("hourly_mm"))
    minute_mm = F.col("minute_mm")
    hourly_mm = F.col("hourly_mm")
    wet_hours_df = (
        minute_rain_df.unionByName(hourly_rain_df, allowMissingColumns=True)
        .groupBy("sta", "dt")
        .agg(total(minute_mm).alias("minute_mm"), F.max(hourly_mm).alias("hourly_mm"))
        .filter((minute_mm > 0) | (hourly_mm > 0))
    )
    status = (
        F.when(hourly_mm.isNull(), "no_hourly")
        .when(minute_mm == 0, "no_minutes")
        .when(F.round(F.abs(minute_mm - hourly_mm), 9) <= tolerance_mm, "match")
        .otherwise("mismatch")
    )
    return (
        with_divisors(wet_hours_df, calibrations, spread_by=["dt"])
        .withColumn("minute_mm", minute_mm / get_divisor("rain"))
        .select(*wet_hours_df.columns, status.alias("status"))
    )
