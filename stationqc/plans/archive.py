"""Maintenance jobs for the stored multi-year tables: rebuilds, merges and corrections.

Input tables are never modified. A job that maintains a table stores it under `output_dir` and
initializes it from a copy of the input table on the first run.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationqc import schemas
from stationqc.config import PROCESSING_YEAR, REPORT_TIME, SENSOR_BY_MEASURE
from stationqc.functions.clock import MIN_YEAR, MAX_YEAR
from stationqc.functions.literals import create_literal_df
from stationqc.operators import calibration, history
from stationqc.operators.downloads import filter_latest_downloads
from stationqc.operators.merging import get_new_rain_records, upsert_hourly
from stationqc.operators.parsing import parse_logger_records
from stationqc.operators.quality import build_filtered_table
from stationqc.operators.records import build_hourly_table
from stationqc.sources.folders import HadoopDirectory
from stationqc.sources.parallel import run_concurrently
from stationqc.sources.products import replace_partitions, write_table
from stationqc.sources.scratch import resolve_output_root
from stationqc.sources.tables import (
    DEFAULT_LOOKUPS,
    TABLE_SCHEMAS,
    read_ranges,
    read_table,
)
from stationqc.sources.versioned import VersionedTable


def refresh_year(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = (PROCESSING_YEAR,),
) -> DataFrame:
    """Rebuild `years` of the quality-controlled archive from the latest downloads.

    The archive is partitioned by year, and other partitions are untouched. Returns the full archive.
    """
    root = resolve_output_root(spark, output_dir)
    path = f"{root}/filtered_archive"

    def initialize_archive() -> None:
        # The initial copy is committed by an atomic rename, so an existing archive is complete.
        if not HadoopDirectory(spark, root).holds("filtered_archive"):
            source_df = read_table(spark, data_dir, "hourly_filtered")
            write_table(source_df, root, "filtered_archive", ["year"])

    def rebuild_years() -> DataFrame:
        return build_filtered_table(
            _build_latest_hourly(spark, data_dir, years), read_ranges(spark, data_dir)
        )

    _, rebuilt_df = run_concurrently(spark, initialize_archive, rebuild_years)
    replace_partitions(rebuilt_df, path, "year", years, "parquet")
    return (
        spark.read.schema(schemas.HOURLY_FILTERED)
        .parquet(path)
        .select(rebuilt_df.columns)
    )


def lossless_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the hourly table for all years from every download in the line archive.

    Unlike the yearly build, this keeps hourly records that match a rain record and does not
    calibrate sentinels.
    """
    hourly_df = build_hourly_table(
        parse_logger_records(read_table(spark, data_dir, "logger_lines")),
        read_table(spark, data_dir, "calibrations"),
        lossless=True,
        keep_sentinels=True,
    )
    return write_table(
        hourly_df, resolve_output_root(spark, output_dir), "hourly_lossless", ["year"]
    )


def hourly_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the history of when each station hour was inserted, updated or deleted by a download."""
    tables = (
        read_table(spark, data_dir, name) for name in ("logger_lines", "calibrations")
    )
    versions = history.build_hourly_versions(*tables)
    return write_table(
        versions, resolve_output_root(spark, output_dir), "hourly_versions", ["year"]
    )


def hourly_as_of(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = REPORT_TIME - timedelta(days=1),
) -> DataFrame:
    """Return a point-in-time snapshot of the hourly table using only the stored version history.

    Builds the history first if it does not exist in `output_dir`.
    """
    root = resolve_output_root(spark, output_dir)
    if not HadoopDirectory(spark, root).holds("hourly_versions"):
        hourly_version_history(spark, data_dir, root)
    versions = spark.read.schema(schemas.HOUR_VERSIONS).parquet(
        f"{root}/hourly_versions"
    )
    return history.get_hourly_snapshot(versions, as_of)


def hourly_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = PROCESSING_YEAR,
) -> DataFrame:
    """Upsert one year of the latest downloads into the hourly table, keeping unmatched hours.

    `action` records each row's outcome in the latest merge of its year: inserted, replaced or kept.
    Only that year's partition is rewritten, and an interrupted merge leaves the table unchanged.
    """
    table = _year_partitioned_table(
        spark, output_dir, "hourly_merged", f"{schemas.HOURLY_RAW}, action STRING"
    )
    if not table.exists():
        source_df = read_table(spark, data_dir, "hourly_raw").distinct()
        table.append(source_df.withColumn("action", F.lit("kept")))
    partitions = table.partitions_of(create_literal_df(spark, [(year,)], "year INT"))
    merged_df = upsert_hourly(
        table.read(partitions), _build_latest_hourly(spark, data_dir, [year])
    )
    table.replace(merged_df, partitions)
    return table.read()


def minute_rain_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append downloaded rain records that are not yet in the minute-rain table.

    `is_new` flags the rows that came from downloads. The job is idempotent.
    """
    table = _year_partitioned_table(
        spark, output_dir, "rain_merged", f"{schemas.RAIN_RAW}, is_new BOOLEAN"
    )
    if not table.exists():
        source_df = read_table(spark, data_dir, "rain_raw").distinct()
        table.append(source_df.withColumn("is_new", F.lit(False)))
    new_records = get_new_rain_records(
        table.read(), read_table(spark, data_dir, "logger_lines")
    )
    table.append(new_records.withColumn("is_new", F.lit(True)))
    return table.read()


def recalibrate_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply effective-dated field calibrations to all hourly records, replacing the old divisors.

    Each run writes the full table as a new version. Returns the calibrated measures with the IDs
    of the recalibrations applied.
    """
    recalibrated_df = calibration.recalibrate(
        read_table(spark, data_dir, "hourly_raw"),
        read_table(spark, data_dir, "calibrations"),
        read_table(spark, data_dir, "recalibrations"),
    )
    table = _year_partitioned_table(
        spark, output_dir, "hourly_recalibrated", recalibrated_df.schema.toDDL()
    )
    table.replace(recalibrated_df, table.partitions())
    return table.read().select(
        *schemas.RECORD_KEY, *SENSOR_BY_MEASURE, "solar_recal_id", "rain_recal_id"
    )


def sentinel_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore sentinels corrupted by calibration, write the table and return the repaired cells."""
    hourly_df = read_table(spark, data_dir, "hourly_raw")
    calibrations = read_table(spark, data_dir, "calibrations")
    repaired_df = calibration.restore_sentinels(hourly_df.distinct(), calibrations)
    write_table(
        repaired_df, resolve_output_root(spark, output_dir), "hourly_repaired", ["year"]
    )
    return calibration.find_corrupted_sentinels(hourly_df, calibrations)


def write_default_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the default calibrations, ranges and field names to `data_dir` if they are missing."""
    directory = HadoopDirectory(spark, data_dir)
    missing_tables = [
        name for name in DEFAULT_LOOKUPS if not directory.holds(f"{name}.parquet")
    ]
    for name in missing_tables:
        lookup_df = create_literal_df(spark, DEFAULT_LOOKUPS[name], TABLE_SCHEMAS[name])
        write_table(lookup_df, data_dir, f"{name}.parquet")
    results = [(name, name in missing_tables) for name in DEFAULT_LOOKUPS]
    return create_literal_df(spark, results, "table STRING, written BOOLEAN")


def _year_partitioned_table(
    spark: SparkSession, output_dir: str | None, name: str, schema: str
) -> VersionedTable:
    """Return a table with one partition per valid year, plus one for all years from faulty clocks."""
    valid_year = F.when(F.col("year").between(MIN_YEAR, MAX_YEAR), F.col("year"))
    return VersionedTable(
        spark, f"{resolve_output_root(spark, output_dir)}/{name}", schema, valid_year
    )


def _build_latest_hourly(
    spark: SparkSession, data_dir: str, years: Sequence[int]
) -> DataFrame:
    lines = filter_latest_downloads(read_table(spark, data_dir, "logger_lines"))
    return build_hourly_table(
        parse_logger_records(lines, years), read_table(spark, data_dir, "calibrations")
    )
