"""Streaming jobs that incrementally update a table from incoming files and return it.

With `landing_dir`, a run processes the files added to `<landing_dir>/<input table>/` since the
previous run. Without it, the job runs a backfill: the input table in `data_dir` is replayed in
several batches, and the stream is stopped and restarted from its checkpoint between them.

`period` (day, week, month or year) sets the granularity of a new store's date-partitioned tables.
A batch rewrites only the partitions that it has rows for.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stationqc.config import PROCESSING_YEAR, REPORT_TIME, WINDY_THRESHOLD_MPH
from stationqc.sources.scratch import resolve_output_root, create_scratch_dir
from stationqc.sources.tables import read_ranges, read_table
from stationqc.streaming import downloads, hourly, rain
from stationqc.streaming.flat_folder import sync_flat_folder
from stationqc.streaming.replay import replay_files, replay_tables
from stationqc.streaming.runner import DEFAULT_PERIOD, StreamStore

BACKFILL_BATCHES = 3


def stream_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Append the parsed records of each new download to a raw table, exactly once."""

    def ingest(store: StreamStore, source_dir: str) -> DataFrame:
        raw_table_path = f"{store.path}/records"
        return downloads.ingest_new_files(
            spark, source_dir, raw_table_path, store.checkpoint_dir
        )

    store = _create_store(spark, output_dir, "raw_records")
    return _run(ingest, store, ["logger_lines"], data_dir, landing_dir)


def stream_flat_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Sync a record table with a flat directory whose files are overwritten by each download.

    The `.dat` files are read directly from `landing_dir`. A backfill replays `logger_files`.
    """
    store = _create_store(spark, output_dir, "flat_folder")
    if landing_dir:
        return sync_flat_folder(store, landing_dir)
    backfill_dir = create_scratch_dir(spark, "landing")
    for _ in replay_files(
        read_table(spark, data_dir, "logger_files"), backfill_dir, BACKFILL_BATCHES
    ):
        result_df = sync_flat_folder(store, backfill_dir)
    return result_df


def stream_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    year: int = PROCESSING_YEAR,
) -> DataFrame:
    """Refresh the year's filtered table; each download replaces its file's previous version."""
    update_fn = partial(
        downloads.update_checked_year,
        year=year,
        calibrations=read_table(spark, data_dir, "calibrations"),
        ranges=read_ranges(spark, data_dir),
    )
    store = _create_store(spark, output_dir, f"checked_{year}")
    return _run(update_fn, store, ["logger_lines"], data_dir, landing_dir)


def stream_latest_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    period: str = DEFAULT_PERIOD,
) -> DataFrame:
    """Upsert the latest record for each station hour across all downloads."""
    store = _create_store(spark, output_dir, "latest_records", period)
    return _run(
        downloads.update_latest_records, store, ["logger_lines"], data_dir, landing_dir
    )


def stream_daily_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    period: str = DEFAULT_PERIOD,
) -> DataFrame:
    """Update daily rain and temperature aggregates, handling late and duplicate hourly records."""
    update_fn = partial(hourly.update_daily_totals, ranges=read_ranges(spark, data_dir))
    store = _create_store(spark, output_dir, "daily_totals", period)
    return _run(update_fn, store, ["hourly_raw"], data_dir, landing_dir)


def stream_range_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    period: str = DEFAULT_PERIOD,
) -> DataFrame:
    """Update daily counts of out-of-range readings per site and measure."""
    update_fn = partial(
        hourly.update_fault_tally,
        stations=read_table(spark, data_dir, "stations"),
        ranges=read_ranges(spark, data_dir),
    )
    store = _create_store(spark, output_dir, "range_monitor", period)
    return _run(update_fn, store, ["hourly_raw"], data_dir, landing_dir)


def stream_gust_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    threshold_mph: float = WINDY_THRESHOLD_MPH,
    period: str = DEFAULT_PERIOD,
) -> DataFrame:
    """Upsert one alert per station and day as soon as a gust reaches `threshold_mph`."""
    update_fn = partial(hourly.update_gust_alerts, threshold_mph=threshold_mph)
    store = _create_store(spark, output_dir, "gust_alerts", period)
    return _run(update_fn, store, ["hourly_filtered"], data_dir, landing_dir)


def stream_station_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    now: datetime = REPORT_TIME,
) -> DataFrame:
    """Track each station's latest readings and flag stations that have stopped reporting."""
    stations_df = read_table(spark, data_dir, "stations")
    update_fn = partial(hourly.update_station_board, stations=stations_df, now=now)
    store = _create_store(spark, output_dir, "station_status")
    return _run(update_fn, store, ["hourly_filtered"], data_dir, landing_dir)


def stream_rain_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    threshold_mm: float = rain.HEAVY_RAIN_MM,
    period: str = DEFAULT_PERIOD,
) -> DataFrame:
    """Detect heavy rain in incoming per-minute gauge records using sliding one-hour windows."""
    update_fn = partial(rain.update_heavy_rain, threshold_mm=threshold_mm)
    store = _create_store(spark, output_dir, "rain_windows", period)
    return _run(update_fn, store, ["rain_raw"], data_dir, landing_dir)


def stream_rain_context(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    period: str = DEFAULT_PERIOD,
) -> DataFrame:
    """Join incoming rain minutes to their hourly record and flag rain at or below freezing."""
    update_fn = partial(rain.update_rain_context, ranges=read_ranges(spark, data_dir))
    store = _create_store(spark, output_dir, "rain_context", period)
    return _run(update_fn, store, ["rain_raw", "hourly_raw"], data_dir, landing_dir)


def _create_store(
    spark: SparkSession, output_dir: str | None, name: str, period: str = DEFAULT_PERIOD
) -> StreamStore:
    return StreamStore(
        spark, f"{resolve_output_root(spark, output_dir)}/live/{name}", period
    )


def _run(
    update_fn: Callable[..., DataFrame],
    store: StreamStore,
    input_tables: Sequence[str],
    data_dir: str,
    landing_dir: str | None,
) -> DataFrame:
    """Call `update_fn` with the store and each input's landing path, once or per backfill batch."""
    if landing_dir:
        return update_fn(store, *(f"{landing_dir}/{name}" for name in input_tables))
    backfill_dir = f"{store.path}/landing"
    input_dfs = {name: read_table(store.spark, data_dir, name) for name in input_tables}
    for _ in replay_tables(store.spark, input_dfs, backfill_dir, BACKFILL_BATCHES):
        result_df = update_fn(
            store, *(f"{backfill_dir}/{name}" for name in input_tables)
        )
    return result_df
