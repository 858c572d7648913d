"""Data quality logs with one row per invalid cell, and the long-format transforms they use."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationqc.config import MISSING, NOT_COLLECTED, SENTINELS, VALID_RANGES, Ranges
from stationqc.functions.literals import create_literal_df
from stationqc.functions.readings import is_out_of_range, is_sentinel
from stationqc.operators.quality import derive_calendar, derive_timestamp
from stationqc.operators.records import fill_missing
from stationqc.operators.reshape import to_long, to_wide
from stationqc.schemas import (
    FIELD_LABELS,
    HOUR_KEY,
    LOGGER_MEASURES,
    MEASURES,
    RECORD_KEY,
    VARIABLE_RANGES,
)


def build_sentinel_log(
    hourly: DataFrame, field_names: DataFrame, sentinels: Sequence[float] = SENTINELS
) -> DataFrame:
    """Return the cells that contain a sentinel value, using the field labels X1 to X28."""
    cells = to_long(
        hourly.withColumnsRenamed(FIELD_LABELS),
        ids=[FIELD_LABELS[name] for name in RECORD_KEY],
        measures=[FIELD_LABELS[name] for name in MEASURES],
    )
    return label_variables(cells.filter(F.col("value").isin(*sentinels)), field_names)


def missing_value_log(hourly: DataFrame, field_names: DataFrame) -> DataFrame:
    """Return the cells that contain the missing-value sentinel (-999)."""
    return build_sentinel_log(hourly, field_names, [MISSING])


def not_collected_log(hourly: DataFrame, field_names: DataFrame) -> DataFrame:
    """Return the cells that contain the not-collected sentinel (-888)."""
    return build_sentinel_log(hourly, field_names, [NOT_COLLECTED])


def label_variables(log: DataFrame, field_names: DataFrame) -> DataFrame:
    """Add `variable_name`, the display name for the field label in `variable`, or null if none."""
    # Labels are unique, so this filter limits the broadcast to 28 rows.
    name_lookup = field_names.filter(F.col("x_header").isin(*FIELD_LABELS.values()))
    labelled = log.join(
        F.broadcast(name_lookup), F.col("variable") == F.col("x_header"), "left"
    )
    return labelled.drop("x_header")


def attach_ranges(long_df: DataFrame, ranges: Ranges = VALID_RANGES) -> DataFrame:
    """Add each cell's `oor_max` and `oor_min`, both null for a measure without a range."""
    range_rows = [(name, high, low) for name, (low, high) in ranges.items()]
    bounds = create_literal_df(long_df.sparkSession, range_rows, VARIABLE_RANGES)
    with_bounds = long_df.join(F.broadcast(bounds), "variable", "left")
    return with_bounds.select(*long_df.columns, "oor_max", "oor_min")


def unpivot_with_ranges(
    wide_df: DataFrame, ids: Sequence[str], ranges: Ranges = VALID_RANGES
) -> DataFrame:
    """Combine `to_long` and `attach_ranges`, looking up bounds by array index to avoid a join."""
    lower_bounds, upper_bounds = zip(
        *(ranges.get(name, (None, None)) for name in MEASURES)
    )

    def lookup_by_measure(values: Sequence, sql_type: str) -> Column:
        return F.get(F.lit(list(values)).cast(f"array<{sql_type}>"), "_measure")

    cells = wide_df.select(
        *ids, F.posexplode(F.array(*MEASURES)).alias("_measure", "value")
    )
    return cells.select(
        *ids,
        lookup_by_measure(MEASURES, "string").alias("variable"),
        "value",
        lookup_by_measure(upper_bounds, "double").alias("oor_max"),
        lookup_by_measure(lower_bounds, "double").alias("oor_min"),
    )


def get_range_bounds() -> tuple[Column, Column]:
    """Return the lower and upper bound columns added by `attach_ranges`."""
    return F.col("oor_min"), F.col("oor_max")


def split_unchecked(
    long_df: DataFrame, exempt: Sequence[str] = LOGGER_MEASURES
) -> tuple[DataFrame, DataFrame]:
    """Split cells into range-checked and exempt, dropping the null bounds from the exempt ones."""
    is_exempt = F.col("variable").isin(*exempt)
    return long_df.filter(~is_exempt), long_df.filter(is_exempt).drop(
        "oor_max", "oor_min"
    )


def rejoin_unchecked(checked: DataFrame, unchecked: DataFrame) -> DataFrame:
    """Union the two outputs of `split_unchecked`, without the bound columns."""
    return checked.drop("oor_max", "oor_min").unionByName(unchecked)


def pivot_observations(checked: DataFrame, unchecked: DataFrame) -> DataFrame:
    """Pivot both inputs to one row per station and hour, filling absent measures with -999.

    Fails if a measure is duplicated for the same station and hour.
    """
    return fill_missing(to_wide(rejoin_unchecked(checked, unchecked), keys=HOUR_KEY))


def flag_errors(long_df: DataFrame) -> DataFrame:
    """Return the invalid range-checked cells with three 0/1 flags. Requires `attach_ranges` first.

    Out-of-range values are also flagged as missing, because they are removed from the
    quality-checked tables.
    """
    value = F.col("value")
    out_of_range = is_out_of_range(value, get_range_bounds())
    flags = {
        "out_of_range_flag": out_of_range,
        "missing_flag": value != NOT_COLLECTED,
        "not_collected_flag": value == NOT_COLLECTED,
    }
    return (
        long_df.filter(
            F.col("oor_min").isNotNull() & (is_sentinel(value) | out_of_range)
        )
        .withColumns({name: flag.cast("int") for name, flag in flags.items()})
        .drop("oor_max", "oor_min")
    )


def flag_out_of_range(long_df: DataFrame) -> DataFrame:
    """Return the `flag_errors` rows for out-of-range values."""
    return flag_errors(long_df.filter(~is_sentinel(F.col("value"))))


def flag_missing(long_df: DataFrame) -> DataFrame:
    """Return the `flag_errors` rows for missing values (-999)."""
    return flag_errors(long_df.filter(F.col("value") == MISSING))


def flag_not_collected(long_df: DataFrame) -> DataFrame:
    """Return the `flag_errors` rows for not-collected values (-888)."""
    return flag_errors(long_df.filter(F.col("value") == NOT_COLLECTED))


def error_log(hourly: DataFrame, ranges: Ranges = VALID_RANGES) -> DataFrame:
    """Return the distinct invalid range-checked cells with the eight IDs, raw value and flags."""
    flagged = flag_errors(unpivot_with_ranges(hourly, RECORD_KEY, ranges)).distinct()
    return derive_calendar(derive_timestamp(flagged))


def find_out_of_range_cells(
    hourly: DataFrame, ranges: Ranges = VALID_RANGES, ids: Sequence[str] = RECORD_KEY
) -> DataFrame:
    """Return the non-sentinel cells that are outside their valid range, in long format."""
    out_of_range = is_out_of_range(F.col("value"), get_range_bounds())
    return (
        unpivot_with_ranges(hourly, ids, ranges)
        .filter(out_of_range)
        .drop("oor_max", "oor_min")
    )
