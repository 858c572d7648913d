"""Sensor fault checks on the quality-controlled hourly table, for faults that range checks miss."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stationqc.config import REPORT_DAYS
from stationqc.functions.clock import from_epoch_hours, to_epoch_hours
from stationqc.functions.logic import any_of
from stationqc.functions.numbers import exceeds_limit, median_of_sorted
from stationqc.operators.joins import join_lookup
from stationqc.operators.reshape import unpivot_where, unpivot_non_null
from stationqc.operators.selection import trailing_days, filter_not_null
from stationqc.operators.series import find_runs, assign_overlapping_blocks
from stationqc.schemas import HOUR_KEY, MEASURES
from stationqc.sources.scratch import materialize

# (low, high) pairs of measures that must satisfy low <= high within an hour.
ORDERED_PAIRS = (
    ("minair", "airt"),
    ("airt", "maxair"),
    ("minw", "ms"),
    ("ms", "maxw"),
    ("vms", "ms"),
    ("minsol", "sol"),
    ("sol", "maxsol"),
)
# Measures that only stay constant for hours if the sensor is faulty.
STUCK_CHECK_MEASURES = ("airt", "rh", "ms", "dir", "bar")
# Measures that change slowly enough for linear interpolation over a few hours.
INTERPOLATION_MEASURES = ("airt", "rh", "vp", "cm10", "bar")
# Maximum allowed deviation of a reading from the median of the surrounding hours.
SPIKE_LIMITS = {"airt": 8.0, "rh": 30.0, "bar": 10.0}
# Voltages outside this range indicate a measurement error rather than a battery fault.
PLAUSIBLE_VOLTAGE_RANGE = (0.0, 20.0)
LOW_VOLTAGE_THRESHOLD = 11.5


def to_hourly_series(filtered_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Select `sta`, `dt`, the epoch hour `hour_no` and `measures` from rows with a timestamp."""
    hour_no = to_epoch_hours(F.col("dt")).alias("hour_no")
    return filter_not_null(filtered_df, "dt").select("sta", "dt", hour_no, *measures)


def hourly_block_window() -> WindowSpec:
    """Return the window spec for an hourly series split by `assign_overlapping_blocks`."""
    return Window.partitionBy("sta", "_block").orderBy("hour_no")


def find_record_gaps(filtered_df: DataFrame) -> DataFrame:
    """Find runs of missing hours between each station's first and last record."""
    runs = find_runs(to_hourly_series(filtered_df, []), ["sta"], F.col("hour_no"))
    gap_start = F.col("previous_end") + 1
    gap_end = F.col("run_start") - 1
    return filter_not_null(runs, "previous_end").select(
        "sta",
        from_epoch_hours(gap_start).alias("gap_start"),
        from_epoch_hours(gap_end).alias("gap_end"),
        (gap_end - gap_start + 1).alias("missing_hours"),
    )


def sensor_outages(
    filtered_df: DataFrame, measures: Sequence[str] = MEASURES, min_hours: int = 3
) -> DataFrame:
    """Find runs of consecutive records in which an installed sensor has a null reading.

    A sensor counts as installed if it has any reading, and as `recovered` if it has a later one.
    """
    series = to_hourly_series(filtered_df, measures)
    last_reading_hours = series.groupBy("sta").agg(
        *(
            F.max(F.when(F.col(name).isNotNull(), F.col("hour_no"))).alias(
                f"last_{name}"
            )
            for name in measures
        )
    )
    # Mark each null cell with the hour of its sensor's last reading. That hour is null for sensors
    # that were never installed, so their cells (most of the nulls) are dropped before the shuffle.
    marked_df = join_lookup(
        series, materialize(last_reading_hours), ["sta"], "inner", ["dt"]
    ).withColumns(
        {name: F.when(F.col(name).isNull(), F.col(f"last_{name}")) for name in measures}
    )
    missing_cells = unpivot_non_null(marked_df, ["sta", "hour_no"], measures)
    outages = find_runs(
        missing_cells, ["sta", "variable"], F.col("hour_no"), merge={"value": F.max}
    )
    return outages.filter(F.col("run_rows") >= min_hours).select(
        "sta",
        "variable",
        from_epoch_hours(F.col("run_start")).alias("start_dt"),
        from_epoch_hours(F.col("run_end")).alias("end_dt"),
        F.col("run_rows").alias("hours"),
        (F.col("value") > F.col("run_end")).alias("recovered"),
    )


def find_order_violations(
    filtered_df: DataFrame, pairs: Sequence[tuple[str, str]] = ORDERED_PAIRS
) -> DataFrame:
    """Return one row per station hour and measure pair whose low value exceeds its high value."""
    comparisons = [
        F.struct(
            F.lit(low).alias("low_variable"),
            F.lit(high).alias("high_variable"),
            F.col(low).alias("low_value"),
            F.col(high).alias("high_value"),
        )
        for low, high in pairs
    ]
    return (
        filtered_df.filter(any_of(F.col(low) > F.col(high) for low, high in pairs))
        .select(*HOUR_KEY, F.inline(F.array(*comparisons)))
        .filter(F.col("low_value") > F.col("high_value"))
    )


def find_stuck_runs(
    filtered_df: DataFrame,
    measures: Sequence[str] = STUCK_CHECK_MEASURES,
    min_hours: int = 6,
) -> DataFrame:
    """Find runs of at least `min_hours` (two or more) consecutive hours with identical readings."""
    window = hourly_block_window()
    lag_cols = {
        f"previous_{name}": F.lag(name).over(window) for name in ("hour_no", *measures)
    }
    consecutive_df = (
        assign_overlapping_blocks(
            to_hourly_series(filtered_df, measures), "hour_no", back=1
        )
        .withColumns(lag_cols)
        .filter(F.col("_own") & (F.col("previous_hour_no") == F.col("hour_no") - 1))
    )
    # Keep only the few cells that equal the previous hour's; each run starts one hour before them.
    repeated_cells = unpivot_where(
        consecutive_df,
        ["sta", "hour_no"],
        {name: F.col(name) == F.col(f"previous_{name}") for name in measures},
    )
    runs = find_runs(
        repeated_cells, ["sta", "variable"], F.col("hour_no"), merge={"value": F.max}
    )
    return runs.select(
        "sta",
        "variable",
        from_epoch_hours(F.col("run_start") - 1).alias("start_dt"),
        from_epoch_hours(F.col("run_end")).alias("end_dt"),
        (F.col("run_rows") + 1).alias("hours"),
        "value",
    ).filter(F.col("hours") >= min_hours)


def detect_spikes(
    filtered_df: DataFrame,
    limits: Mapping[str, float] = SPIKE_LIMITS,
    radius_hours: int = 3,
    min_neighbours: int = 4,
) -> DataFrame:
    """Find readings that deviate from the local median by more than their limit.

    The median is taken over the other readings within `radius_hours` on either side.
    """
    window = hourly_block_window()
    offsets = [offset for offset in range(-radius_hours, radius_hours + 1) if offset]
    neighbour_records = F.array(
        *(F.lag("record", offset).over(window) for offset in offsets)
    )
    windowed_df = (
        assign_overlapping_blocks(
            to_hourly_series(filtered_df, list(limits)),
            "hour_no",
            radius_hours,
            radius_hours,
        )
        .withColumn("record", F.struct("hour_no", *limits))
        .withColumn("around", neighbour_records)
        .filter("_own")
    )

    def build_candidate(name: str, limit: float) -> Column:
        # Pre-filter to avoid sorting: a reading close to all neighbours is close to any median of them.
        value = F.col(name)
        neighbours = F.col(f"around.{name}")
        is_candidate = (
            F.greatest(value - F.array_min(neighbours), F.array_max(neighbours) - value)
            >= limit
        )
        fields = [
            value.alias("value"),
            F.lit(limit).alias("limit"),
            neighbours.alias("others"),
        ]
        return F.when(is_candidate, F.struct(*fields))

    candidates = unpivot_non_null(
        windowed_df.withColumns(
            {
                name: build_candidate(name, float(limit))
                for name, limit in limits.items()
            }
        ),
        ["sta", "dt", "hour_no", "around"],
        list(limits),
    ).select("sta", "dt", "hour_no", "around", "variable", "value.*")
    values_in_radius = F.zip_with(
        "others",
        "around.hour_no",
        lambda value, hour: F.when(
            F.abs(hour - F.col("hour_no")) <= radius_hours, value
        ),
    )
    deviation = F.col("value") - F.col("local_median")
    return (
        candidates.withColumn(
            "neighbours", F.sort_array(F.array_compact(values_in_radius))
        )
        .filter(F.size("neighbours") >= min_neighbours)
        .withColumn("local_median", median_of_sorted(F.col("neighbours")))
        .filter(exceeds_limit(deviation, F.col("limit")))
        .withColumn("deviation", F.round(deviation, 6))
        .select("sta", "dt", "variable", "value", "local_median", "deviation")
    )


def interpolate_gaps(
    filtered_df: DataFrame,
    measures: Sequence[str] = INTERPOLATION_MEASURES,
    max_gap_hours: int = 3,
) -> DataFrame:
    """Return linearly interpolated values for short gaps of null readings or missing records."""
    preceding_rows = hourly_block_window().rowsBetween(Window.unboundedPreceding, -1)
    hour = F.col("hour_no")

    def get_preceding_gap(name: str) -> Column:
        value = F.col(name)
        gap_hours = (
            hour - F.max(F.when(value.isNotNull(), hour)).over(preceding_rows) - 1
        )
        gap = F.struct(
            F.last(value, True).over(preceding_rows).alias("before"),
            value.alias("after"),
            gap_hours.cast("int").alias("gap_hours"),
        )
        return F.when(value.isNotNull() & gap_hours.between(1, max_gap_hours), gap)

    gaps_df = (
        assign_overlapping_blocks(
            to_hourly_series(filtered_df, measures), "hour_no", back=max_gap_hours + 1
        )
        .withColumns({name: get_preceding_gap(name) for name in measures})
        .filter("_own")
    )
    span, step = F.col("gap_hours") + 1, F.col("step")
    return (
        unpivot_non_null(gaps_df, ["sta", "hour_no"], measures)
        .select("sta", "hour_no", "variable", "value.*")
        .withColumn("step", F.explode(F.sequence(F.lit(1), "gap_hours")))
        .select(
            "sta",
            from_epoch_hours(hour - span + step).alias("dt"),
            "variable",
            (F.col("before") + (F.col("after") - F.col("before")) * step / span).alias(
                "value"
            ),
            "gap_hours",
        )
    )


def forecast_battery_voltage(
    filtered_df: DataFrame,
    as_of: date,
    days: int = REPORT_DAYS,
    low_volts: float = LOW_VOLTAGE_THRESHOLD,
    min_days: int = 3,
) -> DataFrame:
    """Fit a linear trend to daily minimum voltages before `as_of` and extrapolate `days` past it."""
    voltage = F.col("bat")
    daily_lows = (
        trailing_days(filtered_df, as_of, days)
        .filter(
            (voltage > PLAUSIBLE_VOLTAGE_RANGE[0])
            & (voltage < PLAUSIBLE_VOLTAGE_RANGE[1])
        )
        .groupBy("sta", "date")
        .agg(F.min(voltage).alias("low"))
    )
    # Count days from the forecast date so that the intercept is the projected voltage.
    day_offset = F.datediff("date", F.lit(as_of + timedelta(days)))
    trends = daily_lows.groupBy("sta").agg(
        F.count("*").alias("days"),
        F.max_by("low", "date").alias("last_low"),
        F.round(F.regr_slope("low", day_offset), 9).alias("slope"),
        F.regr_intercept("low", day_offset).alias("projected"),
    )
    return trends.filter(F.col("days") >= min_days).withColumn(
        "needs_visit", F.least("last_low", F.round("projected", 6)) < low_volts
    )
