"""Raw stage (first stage): load logger files into the hourly, minute rain and sentinel tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationqc.config import MISSING, PROCESSING_YEAR
from stationqc.operators.logs import build_sentinel_log
from stationqc.operators.parsing import prefilter_by_year, parse_logger_records
from stationqc.operators.records import deduplicate_with_counts, extract_minute_rain
from stationqc.operators.selection import filter_year
from stationqc.operators.stages import process_raw
from stationqc.sources import products
from stationqc.sources.logger_files import read_bundle, read_logger_files, write_bundle
from stationqc.sources.parallel import run_concurrently
from stationqc.sources.products import (
    read_product,
    write_audit,
    write_headerless,
    write_product,
)
from stationqc.sources.scratch import (
    materialize,
    resolve_output_root,
    release_materialized,
    create_scratch_dir,
)
from stationqc.sources.tables import read_table

log = logging.getLogger(__name__)


def hourly_raw_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = PROCESSING_YEAR,
    landing_dir: str | None = None,
) -> DataFrame:
    """Build the year's calibrated hourly table from logger files and publish all raw products.

    Reads every download in `landing_dir` if given, otherwise every download in the line archive.
    Records for the same station and hour are deduplicated by keeping the first in source order.
    The log and the `split_check` audit table report whether the rain and hourly row counts sum to
    the total. A rerun overwrites the year's output.
    """
    root = resolve_output_root(spark, output_dir)
    if landing_dir:
        records = read_logger_files(spark, landing_dir, [year])
    else:
        records = restore_and_read_records(
            read_table(spark, data_dir, "logger_lines"), [year]
        )
    deduplicated = materialize(deduplicate_with_counts(records))
    publish_raw_products(deduplicated, data_dir, root, year)
    release_materialized(deduplicated)
    return read_product(spark, root, products.HOURLY, year)


def minute_rain_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = PROCESSING_YEAR,
) -> DataFrame:
    """Publish the year's one-minute rain records, which loggers interleave with hourly records."""
    root = resolve_output_root(spark, output_dir)
    records = parse_logger_records(read_table(spark, data_dir, "logger_lines"), [year])
    write_product(extract_minute_rain(records), root, products.RAIN, year)
    return read_product(spark, root, products.RAIN, year)


def sentinel_logs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = PROCESSING_YEAR,
) -> DataFrame:
    """Publish the logs of missing and not-collected cells in the year's stored hourly table."""
    root = resolve_output_root(spark, output_dir)
    hourly = filter_year(read_table(spark, data_dir, "hourly_raw"), [year])
    field_names = read_table(spark, data_dir, "field_names")
    cells = materialize(build_sentinel_log(hourly, field_names).distinct())
    is_missing = F.col("value") == MISSING
    run_concurrently(
        spark,
        lambda: write_product(
            cells.filter(is_missing), root, products.MISSING_LOG, year
        ),
        lambda: write_product(
            cells.filter(~is_missing), root, products.NOT_COLLECTED_LOG, year
        ),
    )
    release_materialized(cells)
    return read_product(spark, root, products.MISSING_LOG, year).unionByName(
        read_product(spark, root, products.NOT_COLLECTED_LOG, year)
    )


def headerless_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = PROCESSING_YEAR,
) -> DataFrame:
    """Export the year's stored hourly table as 26 fields without a header, and read it back."""
    root = resolve_output_root(spark, output_dir)
    hourly = filter_year(read_table(spark, data_dir, "hourly_raw"), [year]).distinct()
    write_headerless(hourly, root, year)
    return read_product(spark, root, products.HEADERLESS, year)


def restore_and_read_records(
    lines: DataFrame, years: Sequence[int] | None = None
) -> DataFrame:
    """Restore archived downloads to files in a scratch directory, and read their records back."""
    spark = lines.sparkSession
    bundle_path = f"{create_scratch_dir(spark, 'restored')}/bundle"
    write_bundle(prefilter_by_year(lines, years), bundle_path)
    return parse_logger_records(read_bundle(spark, bundle_path), years)


def publish_raw_products(
    deduplicated: DataFrame, data_dir: str, root: str, year: int
) -> None:
    """Write a year's five raw products and split check from `deduplicate_with_counts` output."""
    spark = deduplicated.sparkSession
    lookups = (
        read_table(spark, data_dir, name) for name in ("calibrations", "field_names")
    )
    tables = process_raw(filter_year(deduplicated, [year]), *lookups)
    run_concurrently(
        spark,
        lambda: write_product(tables.hourly, root, products.HOURLY, year),
        lambda: write_headerless(tables.hourly, root, year),
        lambda: write_product(tables.rain, root, products.RAIN, year),
        lambda: write_product(tables.missing_log, root, products.MISSING_LOG, year),
        lambda: write_product(
            tables.not_collected_log, root, products.NOT_COLLECTED_LOG, year
        ),
        lambda: _log_split_check(
            write_audit(tables.split_check, root, products.SPLIT_CHECK, year)
        ),
    )
    release_materialized(tables.hourly)


def _log_split_check(split_check: DataFrame) -> None:
    *counts, rows_equal = split_check.first()
    counts_format = (
        "of %d distinct records, %d are rain, %d are hourly and %d only look like rain"
    )
    if rows_equal == "Yes":
        log.info(f"rain and hourly records add up: {counts_format}", *counts)
    else:
        log.warning(f"rain and hourly records do not add up: {counts_format}", *counts)
