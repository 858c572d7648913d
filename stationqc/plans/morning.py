"""Daily batch pipeline that builds hourly products and reports from logger files in resumable stages."""

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationqc.config import PROCESSING_YEAR, REPORT_DATE, REPORT_DAYS
from stationqc.operators import daily
from stationqc.operators.audit import audit_records
from stationqc.operators.downloads import filter_latest_downloads
from stationqc.operators.records import deduplicate_with_counts
from stationqc.operators.selection import filter_stations
from stationqc.plans.quality_stage import publish_filtered_products
from stationqc.plans.raw_stage import publish_raw_products, restore_and_read_records
from stationqc.plans.reports import publish_reports
from stationqc.sources import products
from stationqc.sources.journal import CommitLog
from stationqc.sources.logger_files import read_logger_files
from stationqc.sources.parallel import run_concurrently
from stationqc.sources.products import (
    is_published,
    read_audit,
    read_product,
    write_audit,
)
from stationqc.sources.scratch import (
    materialize,
    resolve_output_root,
    release_materialized,
)
from stationqc.sources.tables import read_ranges, read_table

log = logging.getLogger(__name__)

Stages = Mapping[str, Callable[[], None]]


def daily_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = PROCESSING_YEAR,
    report_date: date = REPORT_DATE,
    stations: Sequence[int] | None = None,
    landing_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Publish the year's seven products, audit and reports from each file's latest download.

    Files are read from `landing_dir` if given, otherwise from the line archive. `stations`
    filters the reports, not the products. A failed stage aborts the run, so reports are never
    built from stale products; `resume` continues the run for that report date after its last
    completed stage. Returns the wind report.
    """
    root = resolve_output_root(spark, output_dir)

    @cache
    def get_report_input() -> DataFrame:
        return materialize(
            filter_stations(
                _load_report_input(spark, root, year, report_date), stations
            )
        )

    stages = {
        **_build_product_stages(spark, data_dir, landing_dir, root, year),
        "reports": lambda: publish_reports(
            get_report_input(), root, report_date, stations
        ),
    }
    run_stages(_journal(spark, root, year, report_date), stages, resume)
    return daily.wind_report(get_report_input(), report_date, stations)


def daily_run_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = PROCESSING_YEAR,
    report_date: date = REPORT_DATE,
    landing_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run the daily pipeline's product stages and return the audit written with the products.

    The audit counts the records after each cleaning stage, the duplicates removed, the split into
    rain and hourly records, the records by year, station and time, and the cells in the error log.
    A split that does not reconcile is recorded but does not fail the run. With `resume`, the audit
    of a completed run is read without being recomputed.
    """
    root = resolve_output_root(spark, output_dir)
    stages = _build_product_stages(spark, data_dir, landing_dir, root, year)
    run_stages(_journal(spark, root, year, report_date), stages, resume)
    record_counts_df = read_audit(spark, root, products.RECORD_COUNTS, year)
    return record_counts_df.unionByName(
        read_audit(spark, root, products.FLAG_COUNTS, year)
    )


def daily_run_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = PROCESSING_YEAR,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Resume the product stages of an interrupted daily run and return the product row counts.

    An incomplete first stage is built from the line archive. If `output_dir` records no such run,
    this simulates a restart: a new run is stopped after its first stage and then resumed.
    """
    root = resolve_output_root(spark, output_dir)
    commit_log = _journal(spark, root, year, report_date)
    stages = _build_product_stages(spark, data_dir, None, root, year)
    if commit_log.latest() is None:
        run_stages(commit_log, stages, resume=False, stop_after="raw")
    run_stages(commit_log, stages, resume=True)
    return count_product_rows(spark, root, year)


def run_stages(
    commit_log: CommitLog, stages: Stages, resume: bool, stop_after: str | None = None
) -> None:
    """Run the stages in order, recording each in the commit log once all its output is written."""
    finished_stages = (commit_log.latest() or {}).get("finished", []) if resume else []
    if not resume:
        commit_log.add({"finished": finished_stages})
    for name, run_stage in stages.items():
        if name in finished_stages:
            log.info("stage %s is already finished", name)
        else:
            run_stage()
            finished_stages.append(name)
            commit_log.add({"finished": finished_stages})
        if name == stop_after:
            break


def count_product_rows(spark: SparkSession, root: str, year: int) -> DataFrame:
    """Count the rows per product and station in a year's published files."""
    product_dfs = []
    for product in products.PRODUCT_SCHEMAS:
        df = read_product(spark, root, product, year)
        product_dfs.append(
            df.select(F.lit(product).alias("product"), df[0].alias("sta"))
        )
    combined_df = reduce(DataFrame.unionByName, product_dfs)
    return combined_df.groupBy("product", "sta").agg(F.count("*").alias("row_count"))


def _build_product_stages(
    spark: SparkSession, data_dir: str, landing_dir: str | None, root: str, year: int
) -> Stages:
    ranges = read_ranges(spark, data_dir)

    def run_raw_stage() -> None:
        if landing_dir:
            records_df = read_logger_files(spark, landing_dir, newest_only=True)
        else:
            lines_df = read_table(spark, data_dir, "logger_lines")
            records_df = restore_and_read_records(filter_latest_downloads(lines_df))
        deduplicated_df = materialize(deduplicate_with_counts(records_df))
        record_counts_df = audit_records(deduplicated_df, [year])
        run_concurrently(
            spark,
            lambda: publish_raw_products(deduplicated_df, data_dir, root, year),
            lambda: write_audit(record_counts_df, root, products.RECORD_COUNTS, year),
        )
        release_materialized(deduplicated_df)

    return {
        "raw": run_raw_stage,
        "quality": lambda: publish_filtered_products(
            spark, ranges, root, year, audited=True
        ),
    }


def _load_report_input(
    spark: SparkSession, root: str, year: int, report_date: date
) -> DataFrame:
    """Read the year's filtered table, plus the adjacent year's if the report week overlaps it."""
    candidate_years = {
        year,
        report_date.year,
        (report_date - timedelta(REPORT_DAYS)).year,
    }
    published_years = [
        y for y in candidate_years if is_published(spark, root, products.FILTERED, y)
    ]
    yearly_dfs = [
        read_product(spark, root, products.FILTERED, y) for y in published_years
    ]
    return reduce(DataFrame.unionByName, yearly_dfs)


def _journal(spark: SparkSession, root: str, year: int, report_date: date) -> CommitLog:
    return CommitLog(spark, f"{root}/_runs/{year}/{report_date}")
