"""Streaming jobs for per-minute rain records, deduplicated to the largest amount per minute."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationqc import schemas
from stationqc.config import VALID_RANGES, Ranges
from stationqc.functions.clock import minute_to_hour_start, minutes
from stationqc.operators.quality import (
    nullify_invalid_readings,
    filter_valid_timestamps,
)
from stationqc.operators.rain import largest_per_minute, filter_wet_records
from stationqc.operators.records import dedup_rows
from stationqc.operators.selection import filter_not_null
from stationqc.streaming.runner import StreamStore, read_parquet_stream

WINDOW_MINUTES = 60
SLIDE_MINUTES = 15
HEAVY_RAIN_MM = 2.5

_WINDOW_TOTALS_SCHEMA = (
    "sta BIGINT, window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, "
    "total_mm DOUBLE, wet_minutes BIGINT"
)
_RAIN_CONTEXT_SCHEMA = (
    "sta BIGINT, minute_at TIMESTAMP_NTZ, ppt DOUBLE, "
    "has_record BOOLEAN, airt DOUBLE, maxw DOUBLE, freezing BOOLEAN"
)


def update_heavy_rain(
    store: StreamStore, landing_dir: str, threshold_mm: float = HEAVY_RAIN_MM
) -> DataFrame:
    """Maintain the one-hour windows, sliding every 15 minutes, with at least `threshold_mm` of rain."""
    minute_at = F.col("minute_at")
    # A minute just after midnight also falls in windows that start on the previous day. Store it
    # under both dates, so each date's windows can be recomputed from a single partition.
    earliest_start = minute_at - minutes(WINDOW_MINUTES - SLIDE_MINUTES)
    start_dates = F.array_distinct(
        F.array(earliest_start.cast("date"), minute_at.cast("date"))
    )
    rain_df = filter_wet_records(
        read_parquet_stream(store.spark, landing_dir, schemas.RAIN_RAW)
    ).withColumn("window_date", F.explode(start_dates))
    minutes_table = store.table_by_date(
        "minutes", rain_df.schema.toDDL(), F.col("window_date")
    )
    heavy_rain_table = store.table_by_date(
        "windows", _WINDOW_TOTALS_SCHEMA, F.col("window_start").cast("date")
    )

    def recompute_windows(batch_df: DataFrame) -> None:
        affected_partitions = minutes_table.merge(batch_df, largest_per_minute)
        windows_df = _aggregate_window_totals(minutes_table.read(affected_partitions))
        heavy_rain_table.replace(
            windows_df.filter(F.col("total_mm") >= threshold_mm), affected_partitions
        )

    store.process(rain_df, recompute_windows)
    return heavy_rain_table.read()


def update_rain_context(
    store: StreamStore,
    rain_landing_dir: str,
    hourly_landing_dir: str,
    ranges: Ranges = VALID_RANGES,
) -> DataFrame:
    """Enrich each wet minute with the valid temperature and gust from its hourly record.

    `freezing` flags rain logged at or below 0 degrees, when a tipping-bucket gauge is unreliable.
    Each minute is stored on arrival and enriched once its hourly record arrives. A stream-stream
    outer join would require a watermark, so both sides are stored and joined per micro-batch.
    """
    rain_df = filter_wet_records(
        read_parquet_stream(store.spark, rain_landing_dir, schemas.RAIN_RAW)
    )
    hourly_df = filter_valid_timestamps(
        read_parquet_stream(store.spark, hourly_landing_dir, schemas.HOURLY_RAW)
    )
    conditions_df = nullify_invalid_readings(
        hourly_df, ranges, ["airt", "maxw"]
    ).select("sta", "dt", "airt", "maxw")
    hour_start = minute_to_hour_start(F.col("minute_at"))
    hourly_table = store.table_by_date(
        "hours", conditions_df.schema.toDDL(), F.col("dt").cast("date")
    )
    context_table = store.table_by_date(
        "context", _RAIN_CONTEXT_SCHEMA, hour_start.cast("date")
    )

    def enrich_minutes(batch_df: DataFrame) -> None:
        new_minutes_df = filter_not_null(batch_df, "minute_at").select(rain_df.columns)
        affected_partitions = hourly_table.merge(
            filter_not_null(batch_df, "dt"), dedup_rows
        )
        affected_partitions |= context_table.partitions_of(new_minutes_df)
        enriched_df = (
            largest_per_minute(
                context_table.read(affected_partitions)
                .select(rain_df.columns)
                .unionByName(new_minutes_df)
            )
            .withColumn("dt", hour_start)
            .join(
                hourly_table.read(affected_partitions).withColumn(
                    "has_record", F.lit(True)
                ),
                ["sta", "dt"],
                "left",
            )
            .fillna(False, ["has_record"])
            .withColumn("freezing", F.col("airt") <= 0)
        )
        context_table.replace(enriched_df, affected_partitions)

    store.process(
        rain_df.unionByName(conditions_df, allowMissingColumns=True), enrich_minutes
    )
    return context_table.read()


def _aggregate_window_totals(minutes_df: DataFrame) -> DataFrame:
    window = F.window(
        "minute_at", f"{WINDOW_MINUTES} minutes", f"{SLIDE_MINUTES} minutes"
    )
    return (
        minutes_df.groupBy("sta", "window_date", window)
        .agg(
            F.round(F.sum("ppt"), 6).alias("total_mm"),
            F.count("*").alias("wet_minutes"),
        )
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
        .filter(F.col("window_start").cast("date") == F.col("window_date"))
    )
