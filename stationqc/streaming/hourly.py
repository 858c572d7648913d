"""Streaming jobs that process incoming hourly records."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationqc import schemas
from stationqc.config import VALID_RANGES, WINDY_THRESHOLD_MPH, Ranges
from stationqc.functions.clock import to_epoch_hours, timestamp_ntz_literal
from stationqc.functions.numbers import total
from stationqc.functions.wind import to_mph
from stationqc.operators.daily import aggregate_station_days
from stationqc.operators.logs import find_out_of_range_cells
from stationqc.operators.peers import with_site
from stationqc.operators.quality import (
    nullify_invalid_readings,
    filter_valid_timestamps,
)
from stationqc.operators.records import dedup_rows
from stationqc.operators.wind import windy_hours
from stationqc.sources.versioned import VersionedTable
from stationqc.streaming.runner import StreamStore, read_parquet_stream

_DAILY_MEASURES = ("ppt", "airt", "minair", "maxair")
_DAILY_TOTALS_SCHEMA = (
    "sta BIGINT, date DATE, hours BIGINT, precip_total_mm DOUBLE, no_hrly_records BIGINT, "
    "mean_temp DOUBLE, min_temp DOUBLE, max_temp DOUBLE"
)
_FAULT_COUNTS_SCHEMA = (
    "site_id BIGINT, date DATE, variable STRING, cells BIGINT, station_count BIGINT, "
    "min_value DOUBLE, max_value DOUBLE"
)
_GUST_ALERTS_SCHEMA = (
    "sta BIGINT, date DATE, first_dt TIMESTAMP_NTZ, last_dt TIMESTAMP_NTZ, "
    "windy_hours BIGINT, peak_mph DOUBLE"
)
_GUST_NOTIFICATIONS_SCHEMA = (
    "sta BIGINT, date DATE, first_dt TIMESTAMP_NTZ, peak_mph DOUBLE"
)


def update_daily_totals(
    store: StreamStore, landing_dir: str, ranges: Ranges = VALID_RANGES
) -> DataFrame:
    """Update daily rain and temperature aggregates from the valid readings in raw hourly records.

    Deduplicated hourly rows are stored, so duplicate and late records are counted exactly once.
    """
    stream_df = filter_valid_timestamps(
        read_parquet_stream(store.spark, landing_dir, schemas.HOURLY_RAW)
    )
    readings_df = nullify_invalid_readings(stream_df, ranges, _DAILY_MEASURES).select(
        "sta", "date", "hour", *_DAILY_MEASURES
    )
    hourly_table = store.table_by_date(
        "hours", readings_df.schema.toDDL(), F.col("date")
    )
    daily_table = store.table_by_date("days", _DAILY_TOTALS_SCHEMA, F.col("date"))

    def recompute_daily_totals(batch_df: DataFrame) -> None:
        affected_partitions = hourly_table.merge(batch_df, dedup_rows)
        totals_df = aggregate_station_days(
            hourly_table.read(affected_partitions),
            hours=F.count("*"),
            precip_total_mm=total("ppt"),
            no_hrly_records=F.count("ppt"),
            mean_temp=F.avg("airt"),
            min_temp=F.min("minair"),
            max_temp=F.max("maxair"),
        )
        daily_table.replace(totals_df, affected_partitions)

    store.process(readings_df, recompute_daily_totals)
    return daily_table.read()


def update_fault_tally(
    store: StreamStore,
    landing_dir: str,
    stations: DataFrame,
    ranges: Ranges = VALID_RANGES,
) -> DataFrame:
    """Update the count of distinct out-of-range cells per site, date and measure.

    Stations that are missing from `stations` or have no site are grouped under a null `site_id`.
    """
    stream_df = filter_valid_timestamps(
        read_parquet_stream(store.spark, landing_dir, schemas.HOURLY_RAW)
    )
    out_of_range_df = find_out_of_range_cells(
        stream_df, ranges, ids=["sta", "date", "hour"]
    )
    cells_table = store.table_by_date(
        "cells", out_of_range_df.schema.toDDL(), F.col("date")
    )
    counts_table = store.table_by_date("tally", _FAULT_COUNTS_SCHEMA, F.col("date"))

    def recompute_fault_counts(batch_df: DataFrame) -> None:
        affected_partitions = cells_table.merge(batch_df, dedup_rows)
        counts_df = (
            with_site(
                cells_table.read(affected_partitions),
                stations,
                "left",
                spread_by=["date", "hour"],
            )
            .groupBy("site_id", "date", "variable")
            .agg(
                F.count("*").alias("cells"),
                F.count_distinct("sta").alias("station_count"),
                F.min("value").alias("min_value"),
                F.max("value").alias("max_value"),
            )
        )
        counts_table.replace(counts_df, affected_partitions)

    store.process(out_of_range_df, recompute_fault_counts)
    return counts_table.read()


def update_gust_alerts(
    store: StreamStore, landing_dir: str, threshold_mph: float = WINDY_THRESHOLD_MPH
) -> DataFrame:
    """Maintain one alert per station and windy date from quality-checked hourly records.

    A notification is appended to `gust_outbox` when an alert is first raised. Windy hours are
    partitioned by period and the query is stateless, so its cost does not grow over time.
    """
    join_keys = ["sta", "date"]
    date_col = F.col("dt").cast("date")
    stream_df = read_parquet_stream(store.spark, landing_dir, schemas.HOURLY_FILTERED)
    windy_df = windy_hours(stream_df, threshold_mph).select("sta", "dt", "maxw")
    hourly_table = store.table_by_date("hours", windy_df.schema.toDDL(), date_col)
    alerts_table = store.table_by_date("alerts", _GUST_ALERTS_SCHEMA, F.col("date"))
    outbox_table = gust_outbox(store)

    def publish_alerts(batch_df: DataFrame) -> None:
        if affected_partitions := hourly_table.merge(batch_df, dedup_rows):
            alerts_df = aggregate_station_days(
                hourly_table.read(affected_partitions).withColumn("date", date_col),
                first_dt=F.min("dt"),
                last_dt=F.max("dt"),
                windy_hours=F.count("*"),
                peak_mph=to_mph(F.max("maxw")),
            )
            outbox_table.append(
                alerts_df.join(
                    outbox_table.read(affected_partitions), join_keys, "left_anti"
                )
            )
            alerts_table.replace(alerts_df, affected_partitions)

    store.process(windy_df, publish_alerts)
    return alerts_table.read()


def gust_outbox(store: StreamStore) -> VersionedTable:
    """Return the notification table of `update_gust_alerts`, with values as of each initial alert."""
    return store.table_by_date("outbox", _GUST_NOTIFICATIONS_SCHEMA, F.col("date"))


def update_station_board(
    store: StreamStore,
    landing_dir: str,
    stations: DataFrame,
    now: datetime,
    silent_after_hours: int = 24,
) -> DataFrame:
    """Update the latest readings and status (`live`, `silent` or `never`) of each listed station.

    Records timestamped at or after `now` indicate clock errors and are ignored. Streaming state is
    one row per station. The status table is rebuilt on every run, because a station can become
    silent without any new data arriving.
    """
    latest_df = (
        read_parquet_stream(store.spark, landing_dir, schemas.HOURLY_FILTERED)
        .filter(F.col("dt") < timestamp_ntz_literal(now))
        .groupBy("sta")
        .agg(F.max("dt").alias("last_dt"), _latest_value("airt"), _latest_value("bat"))
    )
    latest_table = store.table_by_key("latest", latest_df.schema.toDDL(), "sta")
    store.process(
        latest_df, lambda batch_df: latest_table.upsert(batch_df, ["sta"]), "update"
    )

    silent_hours = (
        to_epoch_hours(timestamp_ntz_literal(now))
        - to_epoch_hours(F.col("last_dt"))
        - 1
    )
    status = (
        F.when(silent_hours.isNull(), "never")
        .when(silent_hours >= silent_after_hours, "silent")
        .otherwise("live")
    )
    status_df = (
        stations.select("sta")
        .join(latest_table.read(), "sta", "left")
        .withColumns({"silent_hours": silent_hours, "status": status})
    )
    status_table = store.table_by_key("board", status_df.schema.toDDL(), "sta")
    status_table.replace(status_df, status_table.partitions())
    return status_table.read()


def _latest_value(measure: str) -> Column:
    observed_at = F.when(F.col(measure).isNotNull(), F.col("dt"))
    return F.max_by(measure, observed_at).alias(f"last_{measure}")
