"""Individual pipeline steps exposed as jobs, for debugging and tracing records.

The builds fuse these steps and do not persist intermediate tables. Each job here returns the
output of a single step, using the result of an earlier job as its input.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationqc.config import (
    NONSTANDARD_BAROMETER_STATIONS,
    PROCESSING_YEAR,
    REPORT_DATE,
)
from stationqc.functions.readings import missing_if_out_of_range
from stationqc.operators import (
    calibration,
    daily,
    logs,
    parsing,
    quality,
    records,
    reshape,
    wind,
)
from stationqc.operators import selection as select
from stationqc.plans.raw_stage import restore_and_read_records
from stationqc.schemas import FIELD_LABELS, FIELDS, LINE_KEY, MEASURES
from stationqc.sources import logger_files
from stationqc.sources.scratch import materialize
from stationqc.sources.tables import read_ranges, read_table

_SHORT_WIDTH = len(FIELDS) - 1


def read_logger_files(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Return the parsed records from `landing_dir` if given, otherwise from the line archive."""
    if landing_dir:
        records_df = parsing.parse_logger_records(
            logger_files.read_logger_lines(spark, landing_dir)
        )
    else:
        records_df = restore_and_read_records(
            read_table(spark, data_dir, "logger_lines")
        )
    return _unpack_source_columns(records_df)


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each non-blank line into 28 numeric fields, with null for invalid or absent values."""
    return _parse_numeric_fields(
        read_table(spark, data_dir, "logger_lines"), len(FIELDS)
    )


def pad_short_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records as 28 numeric fields, flagging those without the last field as `padded`."""
    lines_df = read_table(spark, data_dir, "logger_lines")
    flagged_df = lines_df.withColumn("padded", parsing.field_count() <= _SHORT_WIDTH)
    padded_df = parsing.pad_short_layout(
        _parse_numeric_fields(flagged_df.filter("padded"), _SHORT_WIDTH)
    )
    return parsing.union_stations(
        [_parse_numeric_fields(flagged_df.filter("not padded"), len(FIELDS)), padded_df]
    )


def union_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the short-layout and full-layout lines."""
    return pad_short_layout(spark, data_dir).drop("padded")


def name_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records with source metadata, integer key columns and named measure columns."""
    return _parse_named_records(read_table(spark, data_dir, "logger_lines"))


def filter_year(
    spark: SparkSession, data_dir: str, year: int = PROCESSING_YEAR
) -> DataFrame:
    """Return the records for the given year."""
    lines_df = parsing.prefilter_by_year(
        read_table(spark, data_dir, "logger_lines"), [year]
    )
    return select.filter_year(_parse_named_records(lines_df), [year])


def dedup_rows(
    spark: SparkSession, data_dir: str, year: int = PROCESSING_YEAR
) -> DataFrame:
    """Deduplicate the year's records, keeping the first occurrence in source order."""
    return _apply_in_source_order(
        filter_year(spark, data_dir, year), records.dedup_rows
    )


def exclude_minute_rain(
    spark: SparkSession, data_dir: str, year: int = PROCESSING_YEAR
) -> DataFrame:
    """Return the deduplicated records, excluding minute rain and records that match it."""
    deduped_df = materialize(dedup_rows(spark, data_dir, year))
    return records.exclude_minute_rain(
        deduped_df, records.extract_minute_rain(deduped_df)
    )


def fill_missing(
    spark: SparkSession, data_dir: str, year: int = PROCESSING_YEAR
) -> DataFrame:
    """Return the hourly records with null measures filled with -999."""
    return records.fill_missing(exclude_minute_rain(spark, data_dir, year))


def calibrate_solar(
    spark: SparkSession, data_dir: str, year: int = PROCESSING_YEAR
) -> DataFrame:
    """Return the filled records with solar calibration applied."""
    calibrations_df = read_table(spark, data_dir, "calibrations")
    return calibration.calibrate_solar(
        fill_missing(spark, data_dir, year), calibrations_df
    )


def calibrate_precip(
    spark: SparkSession, data_dir: str, year: int = PROCESSING_YEAR
) -> DataFrame:
    """Return the filled records with both solar and precipitation calibration applied."""
    calibrations_df = read_table(spark, data_dir, "calibrations")
    return calibration.calibrate_precip(
        calibrate_solar(spark, data_dir, year), calibrations_df
    )


def drop_invalid_keys(
    spark: SparkSession, data_dir: str, year: int = PROCESSING_YEAR
) -> DataFrame:
    """Return the calibrated records that have a valid station, day and time."""
    return records.drop_invalid_keys(calibrate_precip(spark, data_dir, year))


def dedup_first_by_key(
    spark: SparkSession, data_dir: str, year: int = PROCESSING_YEAR
) -> DataFrame:
    """Return the first record in source order for each valid key."""
    return _apply_in_source_order(
        drop_invalid_keys(spark, data_dir, year), records.dedup_first_by_key
    )


def keep_on_the_hour(
    spark: SparkSession, data_dir: str, year: int = PROCESSING_YEAR
) -> DataFrame:
    """Return the year's hourly table, including each row's source file and line number."""
    return records.keep_on_the_hour(dedup_first_by_key(spark, data_dir, year))


def missing_value_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing (-999) readings in the stored hourly table, across all years."""
    hourly_df = read_table(spark, data_dir, "hourly_raw")
    return logs.missing_value_log(
        hourly_df, read_table(spark, data_dir, "field_names")
    ).distinct()


def not_collected_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the not-collected (-888) readings in the stored hourly table, across all years."""
    hourly_df = read_table(spark, data_dir, "hourly_raw")
    return logs.not_collected_log(
        hourly_df, read_table(spark, data_dir, "field_names")
    ).distinct()


def derive_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct stored hourly records with date, hour and timestamp columns added."""
    return quality.derive_timestamp(
        read_table(spark, data_dir, "hourly_raw").distinct()
    )


def derive_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamped records with the eight `HOUR_IDS` columns, before range checks."""
    return quality.derive_calendar(derive_timestamp(spark, data_dir))


def reset_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamped records with out-of-range readings replaced by -999."""
    ranges = read_ranges(spark, data_dir)
    return quality.reset_out_of_range(derive_calendar(spark, data_dir), ranges)


def sentinels_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range-checked records with both sentinel values replaced by null."""
    return quality.sentinels_to_null(reset_out_of_range(spark, data_dir))


def to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the timestamped records to one row per reading, before range checks."""
    return reshape.to_long(derive_calendar(spark, data_dir))


def split_unchecked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings with a `checked` flag marking those subject to range checks."""
    checked_df, unchecked_df = _split_checked_cells(spark, data_dir)
    return checked_df.withColumn("checked", F.lit(True)).unionByName(
        unchecked_df.withColumn("checked", F.lit(False)), allowMissingColumns=True
    )


def flag_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the checked readings that are outside their valid range."""
    return logs.flag_out_of_range(_split_checked_cells(spark, data_dir)[0])


def flag_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the checked readings that were logged as missing."""
    return logs.flag_missing(_split_checked_cells(spark, data_dir)[0])


def flag_not_collected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the checked readings that were logged as not collected."""
    return logs.flag_not_collected(_split_checked_cells(spark, data_dir)[0])


def rejoin_unchecked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings, with out-of-range values set to -999 and exempt measures unchanged."""
    checked_df, unchecked_df = _split_checked_cells(spark, data_dir)
    masked_value = missing_if_out_of_range(F.col("value"), logs.get_range_bounds())
    return logs.rejoin_unchecked(
        checked_df.withColumn("value", masked_value), unchecked_df
    )


def wind_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filtered hourly table with east and north wind components added."""
    return wind.wind_components(read_table(spark, data_dir, "hourly_filtered"))


def filter_stations(
    spark: SparkSession,
    data_dir: str,
    include: Sequence[int] | None = None,
    exclude: Sequence[int] = NONSTANDARD_BAROMETER_STATIONS,
) -> DataFrame:
    """Return the filtered hourly rows of selected stations (default: the pressure plot's)."""
    return select.filter_stations(
        read_table(spark, data_dir, "hourly_filtered"), include, exclude
    )


def trailing_days(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the filtered hourly rows used by the wind report."""
    return select.trailing_days(
        read_table(spark, data_dir, "hourly_filtered"), report_date
    )


def previous_day(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the filtered hourly rows used by the gust alerts and wind frequencies."""
    return select.previous_day(
        read_table(spark, data_dir, "hourly_filtered"), report_date
    )


def current_month_onward(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the filtered hourly rows used by the precipitation report."""
    return select.current_month_onward(
        read_table(spark, data_dir, "hourly_filtered"), report_date
    )


def daily_precip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the precipitation report's daily aggregates for all dates."""
    return daily.daily_precip(read_table(spark, data_dir, "hourly_filtered"))


def daily_vector_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded resultant wind for each station and date."""
    return daily.daily_vector_wind(read_table(spark, data_dir, "hourly_filtered"))


def _parse_named_records(lines_df: DataFrame) -> DataFrame:
    return parsing.name_columns(parsing.parse_lines(lines_df)).drop("line")


def _unpack_source_columns(df: DataFrame) -> DataFrame:
    return df.select(*(f"_ord.{name}" for name in LINE_KEY), *FIELDS)


def _parse_numeric_fields(lines_df: DataFrame, num_fields: int) -> DataFrame:
    labels = list(FIELD_LABELS.values())[:num_fields]
    return parsing.coerce_numeric(parsing.split_fields(lines_df, num_fields), labels)


def _apply_in_source_order(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    with_order_df = df.select(*FIELDS, parsing.source_order().alias("_ord"))
    return _unpack_source_columns(transform(with_order_df))


def _split_checked_cells(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    ranges = read_ranges(spark, data_dir)
    exempt_measures = [name for name in MEASURES if name not in ranges]
    return logs.split_unchecked(
        logs.attach_ranges(to_long(spark, data_dir), ranges), exempt_measures
    )
