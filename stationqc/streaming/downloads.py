"""Streaming jobs that process incoming logger file downloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationqc import schemas
from stationqc.config import VALID_RANGES, Ranges
from stationqc.functions.clock import date_from_day_of_year
from stationqc.operators.downloads import newest_download_times
from stationqc.operators.joins import join_lookup
from stationqc.operators.merging import newest_versions
from stationqc.operators.parsing import (
    prefilter_by_year,
    name_columns,
    parse_lines,
    source_order,
)
from stationqc.operators.quality import build_filtered_table
from stationqc.operators.records import (
    drop_invalid_keys,
    filter_full_records,
    build_hourly_table,
    keep_on_the_hour,
)
from stationqc.operators.selection import filter_year
from stationqc.sources.folders import HadoopDirectory
from stationqc.sources.logger_files import (
    LOGGER_FILE_GLOB,
    assign_line_numbers,
    add_line_sort_key,
)
from stationqc.sources.products import replace_partitions
from stationqc.sources.scratch import materialize, release_materialized
from stationqc.sources.versioned import VersionedTable
from stationqc.streaming.runner import (
    StreamStore,
    process_available,
    read_parquet_stream,
    read_logger_stream,
)

_RECORDS_SCHEMA = f"{schemas.RECORD_KEY_COLUMNS}, {schemas.LINE_KEY_COLUMNS}, {schemas.MEASURE_COLUMNS}"
_DOWNLOADS_SCHEMA = "file_name STRING, downloaded_at TIMESTAMP_NTZ"


def ingest_new_files(
    spark: SparkSession, landing_dir: str, raw_table_path: str, checkpoint_dir: str
) -> DataFrame:
    """Append records from new downloads, with their source metadata, and return the raw table.

    The landing directory receives either logger files in `downloaded_at=...` subdirectories, or
    Parquet files of archived lines. Each micro-batch writes its own partition, so a retry after a
    failure overwrites its rows instead of duplicating them.
    """
    landing = HadoopDirectory(spark, landing_dir)
    if misplaced_file := landing.last_name(LOGGER_FILE_GLOB):
        raise ValueError(
            f"{misplaced_file} lies directly in {landing_dir}, where a stream would miss its later copies. "
            "Land each retrieval in a downloaded_at=<time> subfolder, or use stream_flat_folder."
        )
    is_text = landing.last_name("downloaded_at=*") is not None

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines_df = (
            assign_line_numbers(add_line_sort_key(batch_df)) if is_text else batch_df
        )
        records_df = (
            parse_lines(lines_df).drop("line").withColumn("batch", F.lit(batch_id))
        )
        replace_partitions(records_df, raw_table_path, "batch", [batch_id], "parquet")

    if is_text:
        stream_df = read_logger_stream(spark, landing_dir)
    else:
        stream_df = read_parquet_stream(spark, landing_dir, schemas.LOGGER_LINES)
    HadoopDirectory(spark, raw_table_path).create()
    process_available(stream_df, checkpoint_dir, write_batch)
    return spark.read.schema(schemas.PARSED_LINES).parquet(raw_table_path).drop("batch")


def update_latest_records(store: StreamStore, landing_dir: str) -> DataFrame:
    """Upsert the latest parsed record for each station and hour, with its source metadata."""
    table = store.table_by_date(
        "records", _RECORDS_SCHEMA, date_from_day_of_year(F.col("year"), F.col("day"))
    )
    lines_df = read_parquet_stream(store.spark, landing_dir, schemas.LOGGER_LINES)
    store.process(
        filter_full_records(_parse_hourly_records(lines_df)),
        lambda batch_df: table.merge(batch_df, newest_versions),
    )
    return table.read()


def update_checked_year(
    store: StreamStore,
    landing_dir: str,
    year: int,
    calibrations: DataFrame,
    ranges: Ranges = VALID_RANGES,
) -> DataFrame:
    """Incrementally update a year's quality-checked hourly table.

    The result matches a full rebuild from each file's latest download. State tables hold the
    records of those downloads and the stations that appear in each one, so when a download is
    superseded, only the buckets of the affected stations are read.
    """
    downloads_table = store.table_by_key("downloads", _DOWNLOADS_SCHEMA, "file_name")
    station_index_table = store.table_by_key(
        "mentions", f"{_DOWNLOADS_SCHEMA}, sta BIGINT", "file_name"
    )
    records_table = store.table_by_key("records", _RECORDS_SCHEMA, "sta")
    hourly_table = store.table_by_key("hourly_filtered", schemas.HOURLY_FILTERED, "sta")

    def join_latest_downloads(df: DataFrame, how: str) -> DataFrame:
        return join_lookup(
            df, downloads_table.read(), schemas.DOWNLOAD_KEY, how, df.columns
        )

    def process_batch(lines_df: DataFrame, batch_id: int) -> None:
        file_partitions = downloads_table.merge(lines_df, newest_download_times)
        parsed_df = _parse_hourly_records(
            join_latest_downloads(prefilter_by_year(lines_df, [year]), "left_semi")
        )
        incoming_df = materialize(filter_year(parsed_df, [year]))
        superseded_df = join_latest_downloads(
            station_index_table.read(file_partitions), "left_anti"
        )
        station_partitions = records_table.partitions_of(
            superseded_df.select("sta").union(incoming_df.select("sta"))
        )

        def rewrite_partitions(table: VersionedTable, partitions: set[str]) -> None:
            retained_df = join_latest_downloads(table.read(partitions), "left_semi")
            table.replace(
                retained_df.unionByName(
                    incoming_df.select(retained_df.columns)
                ).distinct(),
                partitions,
            )

        if station_partitions:
            rewrite_partitions(records_table, station_partitions)
            current_df = records_table.read(station_partitions).withColumn(
                "_ord", source_order()
            )
            hourly_table.replace(
                build_filtered_table(
                    build_hourly_table(current_df, calibrations), ranges
                ),
                station_partitions,
            )
            # Remove superseded index entries last, so a retried batch finds the same buckets.
            rewrite_partitions(station_index_table, file_partitions)
        release_materialized(incoming_df)

    stream_df = read_parquet_stream(store.spark, landing_dir, schemas.LOGGER_LINES)
    process_available(stream_df, store.checkpoint_dir, process_batch)
    return hourly_table.read()


def _parse_hourly_records(lines_df: DataFrame) -> DataFrame:
    return keep_on_the_hour(
        drop_invalid_keys(name_columns(parse_lines(lines_df)))
    ).drop("line")
