"""Entry points for the two pipeline stages, each returning all of its output tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from stationqc.config import VALID_RANGES, Ranges
from stationqc.operators import logs, records
from stationqc.operators.audit import reconcile_split
from stationqc.operators.quality import (
    build_filtered_sentinel_table,
    build_filtered_table,
)
from stationqc.schemas import RAIN_FIELDS
from stationqc.sources.scratch import materialize


class RawTables(NamedTuple):
    """Output tables of the raw processing stage, built from logger records."""

    hourly: DataFrame
    rain: DataFrame
    missing_log: DataFrame
    not_collected_log: DataFrame
    split_check: DataFrame


class CheckedTables(NamedTuple):
    """Output tables of the quality control stage, built from the hourly table."""

    with_nulls: DataFrame
    with_sentinels: DataFrame
    error_log: DataFrame


def process_raw(
    deduplicated_df: DataFrame, calibrations: DataFrame, field_names: DataFrame
) -> RawTables:
    """Split and clean the output of `deduplicate_with_counts`.

    The input is read several times, so callers should materialize it. The hourly table is
    materialized once for all downstream tables, and minute rain needs no shuffle.
    """
    # Rain records only match records with the same key, so only on-the-hour rain can exclude an hour.
    on_the_hour_df = records.keep_on_the_hour(
        records.drop_invalid_keys(deduplicated_df.drop("lines"))
    )
    candidates = records.exclude_minute_rain(
        on_the_hour_df, records.rain_records(on_the_hour_df)
    )
    hourly_df = materialize(
        records.fill_and_calibrate(records.dedup_first_by_key(candidates), calibrations)
    )
    return RawTables(
        hourly_df,
        records.rain_records(deduplicated_df).select(*RAIN_FIELDS),
        logs.missing_value_log(hourly_df, field_names),
        logs.not_collected_log(hourly_df, field_names),
        reconcile_split(deduplicated_df),
    )


def run_quality_control(
    hourly_df: DataFrame, ranges: Ranges = VALID_RANGES
) -> CheckedTables:
    """Add date columns and apply range checks to a table with one row per station and hour."""
    return CheckedTables(
        build_filtered_table(hourly_df, ranges),
        build_filtered_sentinel_table(hourly_df, ranges),
        logs.error_log(hourly_df, ranges),
    )
