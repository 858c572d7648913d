"""Support for manual data review: time series for plotting, samples and reviewer notes."""

import math
import string
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationqc.config import VALID_RANGES, Ranges
from stationqc.functions.clock import from_epoch_hours, to_epoch_hours, to_epoch_seconds
from stationqc.functions.logic import with_pushdown_barrier
from stationqc.functions.numbers import bit_mask
from stationqc.operators.joins import salted_join
from stationqc.operators.logs import find_out_of_range_cells
from stationqc.operators.reshape import measure_position, to_long
from stationqc.operators.selection import (
    filter_stations,
    top_n_per_group,
    filter_not_null,
)
from stationqc.operators.series import block_of, with_row_number
from stationqc.schemas import HOUR_KEY, MEASURES, RECORD_KEY

# Grid cell widths, in hours, used to split note intervals progressively down to single hours.
_GRID_HOURS = (4096, 64, 1)


def station_series(
    filtered_df: DataFrame, variable: str, exclude: Sequence[int] = ()
) -> DataFrame:
    """Return one measure's hourly series per station, with the row number as `position`."""
    dated_df = filter_stations(filter_not_null(filtered_df, "dt"), exclude=exclude)
    points_df = dated_df.select("sta", "dt", F.col(variable).alias("value"))
    numbered_df = with_row_number(
        points_df, ["sta"], "dt", block_of(to_epoch_hours(F.col("dt"))), "position"
    )
    return numbered_df.select("sta", "dt", "position", "value")


def compute_weekly_envelopes(
    filtered_df: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Downsample to the first, last, min and max reading per station, measure and week.

    Weeks start on Monday. At plot resolution, a line through these points looks like the full
    series and preserves outliers.
    """
    # A station has at most 168 records a week, so each week can be collected into sorted arrays.
    # Nulls are filled with NaN because generated code can remove NaN from an array, but not null.
    weekly_df = (
        filter_not_null(filtered_df, "dt")
        .fillna(math.nan, list(measures))
        .groupBy("sta", F.trunc(F.col("dt").cast("date"), "week").alias("week"))
        .agg(F.sort_array(F.collect_list(F.struct("dt", *measures))).alias("records"))
        .select("sta", "week", *(f"records.{name}" for name in ("dt", *measures)))
    )
    series_df = (
        to_long(weekly_df, ["sta", "week", "dt"], measures)
        .withColumn("present", with_pushdown_barrier(F.array_remove("value", math.nan)))
        .filter(F.size("present") > 0)
        .withColumns(
            {"min_value": F.array_min("present"), "max_value": F.array_max("present")}
        )
    )
    timestamp_by_extreme = {
        extreme: F.element_at(
            "dt", F.array_position("value", F.col(extreme)).cast("int")
        )
        for extreme in ("min_value", "max_value")
    }
    return series_df.select(
        "sta",
        "variable",
        "week",
        F.size("present").cast("bigint").alias("readings"),
        F.element_at("present", 1).alias("first_reading"),
        F.element_at("present", -1).alias("last_reading"),
        "min_value",
        timestamp_by_extreme["min_value"].alias("min_dt"),
        "max_value",
        timestamp_by_extreme["max_value"].alias("max_dt"),
    )


def sample_out_of_range_cells(
    hourly_df: DataFrame, ranges: Ranges = VALID_RANGES, size: int = 5, seed: int = 0
) -> DataFrame:
    """Draw a random sample of out-of-range cells, stratified by station and measure.

    Cells are ranked by a seeded hash of their key, so the sample is deterministic regardless of
    row order and task retries.
    """
    stratum_keys = ["sta", "variable"]
    cells_df = find_out_of_range_cells(hourly_df, ranges).distinct()
    sample_hash = F.xxhash64(F.lit(seed).cast("bigint"), "variable", *RECORD_KEY)
    sample_df = top_n_per_group(
        cells_df, stratum_keys, [sample_hash, *RECORD_KEY], size, "_draw"
    )
    sizes_df = cells_df.groupBy(stratum_keys).agg(F.count("*").alias("stratum_size"))
    return sample_df.join(sizes_df, stratum_keys).select(
        *RECORD_KEY, "variable", "value", "stratum_size"
    )


def expand_notes_to_hours(
    filtered_df: DataFrame, notes_df: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Expand notes to one row per station, measure and hour covered.

    Each row has the lowest `note_id` and the number of `notes` covering it.

    Note intervals are clipped to the periods in which their station has records, then split on
    progressively finer grids. Identical intervals are merged after each split, so the cost is
    O(notes + flagged hours) rather than O(notes * flagged hours), regardless of how long the
    intervals are or how much they overlap.
    """
    period_hours, *finer_grids = _GRID_HOURS
    epoch_hour = to_epoch_hours(F.col("dt"))
    periods_df = (
        filter_not_null(filtered_df, "dt")
        .groupBy("sta", block_of(epoch_hour, period_hours).alias("cell"))
        .agg(F.min(epoch_hour).alias("lower"), F.max(epoch_hour).alias("upper"))
    )
    station_bounds_df = periods_df.groupBy("sta").agg(
        F.min("lower").alias("lower"), F.max("upper").alias("upper")
    )
    note_intervals_df = _get_note_intervals(notes_df, measures)
    intervals_df = _clip_intervals(
        salted_join(note_intervals_df, station_bounds_df, ["sta"], "inner", ["note_id"])
    )
    intervals_df = _explode_to_grid_cells(intervals_df, period_hours)
    intervals_df = _merge_identical_intervals(
        _clip_intervals(
            salted_join(intervals_df, periods_df, ["sta", "cell"], "inner", ["note_id"])
        )
    )
    for width in finer_grids:
        cell_bounds = {
            "lower": F.col("cell") * width,
            "upper": (F.col("cell") + 1) * width - 1,
        }
        intervals_df = _merge_identical_intervals(
            _clip_intervals(
                _explode_to_grid_cells(intervals_df, width).withColumns(cell_bounds)
            )
        )
    dt = from_epoch_hours(F.col("first")).alias("dt")
    return intervals_df.select("sta", dt, "variable", "note_id", "notes")


def get_flagged_readings(filtered_df: DataFrame, flags_df: DataFrame) -> DataFrame:
    """Return the readings flagged by `expand_notes_to_hours`, with their note ID and count."""
    value = F.element_at(F.array(*MEASURES), measure_position()).alias("value")
    flagged_df = filtered_df.join(flags_df, ["sta", "dt"]).select(
        "sta", "dt", "variable", value, "note_id", "notes"
    )
    return filter_not_null(flagged_df, "value")


def with_flag_bitmasks(
    filtered_df: DataFrame, flag_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Add one bitmask column per entry in `flag_dfs`, with bit n set if measure n is flagged.

    Each flag table must have the columns `sta`, `dt` and `variable`.
    """
    labelled_dfs = (
        flags_df.select("sta", "dt", "variable", F.lit(name).alias("kind"))
        for name, flags_df in flag_dfs.items()
    )
    date = F.col("dt").cast("date")
    measure_bit = bit_mask(measure_position())
    # Include HOUR_KEY in the join key to avoid skew from rows with a null `dt`.
    bitmasks_df = (
        reduce(DataFrame.union, labelled_dfs)
        .groupBy(
            "sta",
            "dt",
            F.year(date).alias("year"),
            F.dayofyear(date).alias("day_of_year"),
            F.hour("dt").alias("hour"),
        )
        .agg(
            *(
                F.bit_or(F.when(F.col("kind") == name, measure_bit)).alias(name)
                for name in flag_dfs
            )
        )
    )
    return filtered_df.join(bitmasks_df, ["dt", *HOUR_KEY], "left").fillna(
        0, list(flag_dfs)
    )


def nullify_flagged_readings(filtered_df: DataFrame, flags_df: DataFrame) -> DataFrame:
    """Replace the readings flagged by `expand_notes_to_hours` with null, keeping all rows."""
    cleaned_cols = {
        name: F.when(F.col("marked").bitwiseAND(1 << position) == 0, F.col(name))
        for position, name in enumerate(MEASURES, start=1)
    }
    return (
        with_flag_bitmasks(filtered_df, {"marked": flags_df})
        .withColumns(cleaned_cols)
        .select(filtered_df.columns)
    )


def _get_note_intervals(notes_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return each valid note's `first` and `last` epoch hour; `last` is null if open-ended."""
    variable = F.translate(
        F.trim("variable"), string.ascii_uppercase, string.ascii_lowercase
    )
    return (
        filter_not_null(notes_df, "sta", "from_dt")
        .select(
            "sta",
            variable.alias("variable"),
            F.ceil(to_epoch_seconds(F.col("from_dt")) / 3600)
            .cast("bigint")
            .alias("first"),
            F.floor(to_epoch_seconds(F.col("to_dt")) / 3600)
            .cast("bigint")
            .alias("last"),
            "note_id",
            F.lit(1).alias("notes"),
        )
        .filter(F.col("variable").isin(*measures))
    )


def _explode_to_grid_cells(intervals_df: DataFrame, width: int) -> DataFrame:
    cell_ids = F.sequence(
        block_of(F.col("first"), width), block_of(F.col("last"), width)
    )
    return intervals_df.withColumn("cell", F.explode(cell_ids))


def _clip_intervals(intervals_df: DataFrame) -> DataFrame:
    """Clip each interval to its `lower` and `upper` bounds, dropping empty intervals."""
    endpoints = {
        "first": F.greatest("first", "lower"),
        "last": F.least("last", "upper"),
    }
    return (
        intervals_df.withColumns(endpoints)
        .filter(F.col("first") <= F.col("last"))
        .drop("lower", "upper")
    )


def _merge_identical_intervals(intervals_df: DataFrame) -> DataFrame:
    return intervals_df.groupBy("sta", "variable", "first", "last").agg(
        F.min("note_id").alias("note_id"), F.sum("notes").alias("notes")
    )
