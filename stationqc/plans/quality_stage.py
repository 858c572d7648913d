"""Quality stage (second stage): range checks on the hourly table, error logs and quality flags."""

from pyspark.sql import DataFrame, SparkSession

from stationqc.config import PROCESSING_YEAR, Ranges
from stationqc.operators import logs
from stationqc.operators.audit import audit_flags
from stationqc.operators.quality import (
    build_filtered_sentinel_table,
    build_quality_flags,
)
from stationqc.operators.selection import filter_year
from stationqc.operators.stages import run_quality_control
from stationqc.schemas import HOUR_IDS
from stationqc.sources import products
from stationqc.sources.parallel import run_concurrently
from stationqc.sources.products import read_product, write_audit, write_product
from stationqc.sources.scratch import (
    materialize,
    resolve_output_root,
    release_materialized,
)
from stationqc.sources.tables import read_ranges, read_table


def filtered_hourly_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = PROCESSING_YEAR,
    ranges: Ranges | None = None,
    from_published: bool = False,
) -> DataFrame:
    """Add calendar columns to the year's hourly table, apply range checks and publish the results.

    Publishes one variant with nulls and one with sentinel values, and returns the one with nulls.
    The checks read the hourly CSV product, so the three published tables are always consistent.
    That product is first written from the stored hourly table, unless `from_published` indicates
    that the raw stage has already written it to `output_dir`.
    """
    root = resolve_output_root(spark, output_dir)
    if not from_published:
        write_product(
            _load_hourly_year(spark, data_dir, year), root, products.HOURLY, year
        )
    ranges = read_ranges(spark, data_dir) if ranges is None else ranges
    publish_filtered_products(spark, ranges, root, year)
    return read_product(spark, root, products.FILTERED, year)


def filtered_sentinel_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = PROCESSING_YEAR,
) -> DataFrame:
    """Publish the year's filtered table with separate sentinels for missing and not collected."""
    root = resolve_output_root(spark, output_dir)
    hourly = _load_hourly_year(spark, data_dir, year)
    filtered = build_filtered_sentinel_table(hourly, read_ranges(spark, data_dir))
    write_product(filtered, root, products.FILTERED_WITH_SENTINELS, year)
    return read_product(spark, root, products.FILTERED_WITH_SENTINELS, year)


def error_log(
    spark: SparkSession, data_dir: str, year: int = PROCESSING_YEAR
) -> DataFrame:
    """List the year's range-checked cells that are out of range, missing or not collected."""
    hourly = filter_year(read_table(spark, data_dir, "hourly_raw"), [year])
    return logs.error_log(hourly, read_ranges(spark, data_dir))


def flag_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every hourly cell as G (good), M (missing), N (not collected) or R (out of range)."""
    return build_quality_flags(
        read_table(spark, data_dir, "hourly_raw"), read_ranges(spark, data_dir)
    )


def long_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the filtered table to one row per station, hour and measure, with its valid range."""
    filtered = read_table(spark, data_dir, "hourly_filtered")
    return logs.unpivot_with_ranges(filtered, HOUR_IDS, read_ranges(spark, data_dir))


def publish_filtered_products(
    spark: SparkSession, ranges: Ranges, root: str, year: int, audited: bool = False
) -> None:
    """Write both filtered variants of the hourly product under `root`, parsing it only once.

    If `audited` is true, also write the error log and its flag counts.
    """
    hourly = materialize(read_product(spark, root, products.HOURLY, year))
    with_nulls, with_sentinels, errors = run_quality_control(hourly, ranges)

    def write_audit_tables() -> None:
        stored_errors = write_audit(errors, root, products.ERROR_LOG, year)
        write_audit(audit_flags(stored_errors), root, products.FLAG_COUNTS, year)

    run_concurrently(
        spark,
        lambda: write_product(with_nulls, root, products.FILTERED, year),
        lambda: write_product(
            with_sentinels, root, products.FILTERED_WITH_SENTINELS, year
        ),
        *([write_audit_tables] if audited else []),
    )
    release_materialized(hourly)


def _load_hourly_year(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    return filter_year(read_table(spark, data_dir, "hourly_raw"), [year]).distinct()
