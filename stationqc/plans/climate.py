"""Research summaries: daily and monthly aggregates, extremes, wind climatology and rain events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationqc.config import WINDY_THRESHOLD_MPH
from stationqc.operators import climate, daily, rain, wind
from stationqc.sources.products import write_table
from stationqc.sources.scratch import resolve_output_root
from stationqc.sources.tables import read_table


def daily_weather(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily weather aggregates, including vector mean wind, per station and observed date."""
    daily_df = daily.daily_weather(read_table(spark, data_dir, "hourly_filtered"))
    rebalanced_df = daily_df.withColumn("year", F.year("date")).hint(
        "rebalance", "year"
    )
    written_df = write_table(
        rebalanced_df, resolve_output_root(spark, output_dir), "daily_weather", ["year"]
    )
    return written_df.drop("year")


def climate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise temperature, rain and windy days per station, by month and by year."""
    return climate.climate_summary(read_table(spark, data_dir, "hourly_filtered"))


def diurnal_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean diurnal cycle of four measures per station and calendar month."""
    return climate.diurnal_cycle(read_table(spark, data_dir, "hourly_filtered"))


def station_extremes(spark: SparkSession, data_dir: str, top_n: int = 3) -> DataFrame:
    """Return each station's `top_n` hottest, coldest, windiest and wettest days."""
    return climate.rank_extreme_days(
        read_table(spark, data_dir, "hourly_filtered"), top_n
    )


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each station's wind by direction sector and flag the prevailing sector."""
    return wind.compute_wind_rose(read_table(spark, data_dir, "hourly_filtered"))


def site_wind_storms(
    spark: SparkSession, data_dir: str, threshold_mph: float = WINDY_THRESHOLD_MPH
) -> DataFrame:
    """Detect wind storms per site and return their extent and peak gust."""
    filtered_df = read_table(spark, data_dir, "hourly_filtered")
    return wind.detect_wind_storms(
        filtered_df, read_table(spark, data_dir, "stations"), threshold_mph
    )


def rolling_precip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing-week, month-to-date and year-to-date rainfall per station and date."""
    return climate.rolling_precip(read_table(spark, data_dir, "hourly_filtered"))


def dry_spells(spark: SparkSession, data_dir: str, min_days: int = 3) -> DataFrame:
    """Find each station's runs of consecutive dry days. Gauge outages do not count as dry."""
    return climate.dry_spells(read_table(spark, data_dir, "hourly_filtered"), min_days)


def rain_events(
    spark: SparkSession, data_dir: str, max_gap_minutes: int = 360
) -> DataFrame:
    """Sessionize each gauge's rain minutes into events with calibrated depth and prior dry time."""
    rain_df = read_table(spark, data_dir, "rain_raw")
    return rain.rain_events(
        rain_df, read_table(spark, data_dir, "calibrations"), max_gap_minutes
    )


def rain_peak_intensity(
    spark: SparkSession, data_dir: str, durations: Sequence[int] = rain.PEAK_DURATIONS
) -> DataFrame:
    """Compute peak rainfall over 5, 15, 30 and 60 minute windows per gauge and year."""
    return rain.compute_peak_intensities(
        read_table(spark, data_dir, "rain_raw"), durations
    )
