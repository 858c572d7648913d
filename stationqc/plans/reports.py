"""Jobs that build the tables for the two morning reports: wind and weather, and precipitation."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stationqc.config import (
    PRECIP_REPORT_STATIONS,
    REPORT_DATE,
    REPORT_DAYS,
    WIND_REPORT_STATIONS,
    WINDY_THRESHOLD_MPH,
)
from stationqc.operators import daily, wind
from stationqc.operators.selection import filter_stations, previous_day
from stationqc.sources.parallel import run_concurrently
from stationqc.sources.products import write_report
from stationqc.sources.scratch import resolve_output_root
from stationqc.sources.tables import read_table


def wind_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    report_date: date = REPORT_DATE,
    days: int = REPORT_DAYS,
    stations: Sequence[int] | None = None,
    published_stations: Sequence[int] = WIND_REPORT_STATIONS,
) -> DataFrame:
    """Report daily wind, temperature and rain for the days before the report date.

    Returns the rows for `stations` (all by default) and writes the rows for `published_stations`.
    """
    filtered = read_table(spark, data_dir, "hourly_filtered")
    report = daily.wind_report(filtered, report_date, published_stations, days)
    write_report(
        report, resolve_output_root(spark, output_dir), "wind_report", report_date
    )
    return daily.wind_report(filtered, report_date, stations, days)


def gust_alerts(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    threshold_mph: float = WINDY_THRESHOLD_MPH,
    stations: Sequence[int] | None = None,
) -> DataFrame:
    """Build per-station gust alerts for field crews, covering the day before the report date."""
    filtered = filter_stations(read_table(spark, data_dir, "hourly_filtered"), stations)
    return daily.gust_alerts(filtered, report_date, threshold_mph)


def wind_frequency(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    stations: Sequence[int] | None = None,
) -> DataFrame:
    """Count the previous day's hours by wind direction and speed, for a polar plot per station."""
    filtered = filter_stations(read_table(spark, data_dir, "hourly_filtered"), stations)
    return wind.wind_frequency(previous_day(filtered, report_date))


def precip_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    report_date: date = REPORT_DATE,
    stations: Sequence[int] | None = None,
    published_stations: Sequence[int] = PRECIP_REPORT_STATIONS,
) -> DataFrame:
    """Report daily precipitation from the month of the report date onward.

    Returns the rows for `stations` (all by default) and writes the rows for `published_stations`
    together with their coverage for the year.
    """
    filtered = read_table(spark, data_dir, "hourly_filtered")
    coverage, report = daily.precip_report(filtered, report_date, published_stations)
    tables = {"station_coverage": coverage, "precip_report": report}
    _write_reports(spark, tables, resolve_output_root(spark, output_dir), report_date)
    return daily.precip_report(filtered, report_date, stations)[1]


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time range and hourly record count per station and year."""
    return daily.station_coverage(read_table(spark, data_dir, "hourly_filtered"))


def publish_reports(
    filtered: DataFrame, root: str, report_date: date, stations: Sequence[int] | None
) -> None:
    """Write all five morning report tables for the given stations."""
    selected = filter_stations(filtered, stations)
    coverage, precipitation = daily.precip_report(selected, report_date)
    tables = {
        "wind_report": daily.wind_report(selected, report_date),
        "wind_frequency": wind.wind_frequency(previous_day(selected, report_date)),
        "gust_alerts": daily.gust_alerts(selected, report_date),
        "station_coverage": coverage,
        "precip_report": precipitation,
    }
    _write_reports(filtered.sparkSession, tables, root, report_date)


def _write_reports(
    spark: SparkSession, tables: dict[str, DataFrame], root: str, report_date: date
) -> None:
    writes = [
        partial(write_report, df, root, name, report_date)
        for name, df in tables.items()
    ]
    run_concurrently(spark, *writes)
