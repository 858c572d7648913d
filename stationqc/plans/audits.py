"""Audit jobs that profile the logger files and report the effects of cleaning."""

from pyspark.sql import DataFrame, SparkSession

from stationqc.config import PROCESSING_YEAR
from stationqc.operators import audit
from stationqc.operators.parsing import parse_logger_records
from stationqc.sources.tables import read_ranges, read_table


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate logger records across all years, comparing all 28 numeric fields."""
    return audit.count_duplicates(_load_records(spark, data_dir))


def counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct, rain and hourly records for every year in the logger files."""
    return audit.count_record_types(_load_records(spark, data_dir), ["year"])


def counts_by_station(
    spark: SparkSession, data_dir: str, year: int = PROCESSING_YEAR
) -> DataFrame:
    """Count the year's distinct records per station, before and after removing rain records."""
    return audit.count_record_types(_load_records(spark, data_dir, year), ["sta"]).drop(
        "rain_records"
    )


def counts_by_time(
    spark: SparkSession, data_dir: str, year: int = PROCESSING_YEAR
) -> DataFrame:
    """Count the year's hourly keys by clock time, before and after the on-the-hour filter."""
    return audit.count_clock_values(_load_records(spark, data_dir, year))


def split_reconciliation(
    spark: SparkSession, data_dir: str, year: int = PROCESSING_YEAR
) -> DataFrame:
    """Reconcile the year's rain and hourly record counts, and count records lost in the split."""
    return audit.reconcile_split(_load_records(spark, data_dir, year))


def stage_row_counts(
    spark: SparkSession, data_dir: str, year: int = PROCESSING_YEAR
) -> DataFrame:
    """Count the records remaining after each step from the files to the year's hourly table."""
    return audit.count_records_by_stage(_load_records(spark, data_dir), [year])


def record_preview(
    spark: SparkSession,
    data_dir: str,
    year: int = PROCESSING_YEAR,
    num_records: int = 6,
) -> DataFrame:
    """Return the first logger lines overall, and the year's first rain and hourly lines."""
    return audit.preview_records(
        read_table(spark, data_dir, "logger_lines"), [year], num_records
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every measure before and after quality control, with exact quartiles."""
    hourly_df = read_table(spark, data_dir, "hourly_raw").distinct()
    return audit.profile_columns(hourly_df, read_ranges(spark, data_dir))


def record_profile(
    spark: SparkSession, data_dir: str, year: int = PROCESSING_YEAR
) -> DataFrame:
    """Profile every logger record and minute-rain field to reveal invalid values and clock errors."""
    return audit.profile_records(_load_records(spark, data_dir), [year])


def station_pressure_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare air pressure by station and year, to spot barometers that need tighter limits."""
    return audit.compute_station_stats(
        read_table(spark, data_dir, "hourly_filtered"), "bar"
    )


def _load_records(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    lines = read_table(spark, data_dir, "logger_lines")
    return parse_logger_records(lines, None if year is None else [year])
