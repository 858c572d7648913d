"""Low-cost, single-pass profiling jobs that compute approximate statistics over whole tables."""

from pyspark.sql import DataFrame, SparkSession

from stationqc.operators import sketches
from stationqc.sources.products import write_table
from stationqc.sources.scratch import resolve_output_root
from stationqc.sources.tables import read_ranges, read_table


def approx_station_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 1000
) -> DataFrame:
    """Estimate five quantiles per station and measure, as a basis for station-specific limits."""
    filtered = read_table(spark, data_dir, "hourly_filtered")
    return sketches.estimate_station_quantiles(filtered, accuracy=accuracy)


def approx_distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct logger lines without the cost of a full deduplication."""
    return sketches.estimate_distinct_lines(read_table(spark, data_dir, "logger_lines"))


def approx_gust_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly gust histograms per station and merge them into yearly site percentiles."""
    histograms = sketches.monthly_gust_histograms(
        read_table(spark, data_dir, "hourly_filtered")
    )
    stored = write_table(
        histograms, resolve_output_root(spark, output_dir), "gust_histograms"
    )
    return sketches.yearly_gust_percentiles(
        stored, read_table(spark, data_dir, "stations")
    )


def frequent_fault_codes(
    spark: SparkSession, data_dir: str, min_share: float = 0.05
) -> DataFrame:
    """Find undocumented fault codes: frequent values among a measure's out-of-range readings."""
    hourly = read_table(spark, data_dir, "hourly_raw")
    return sketches.find_frequent_fault_values(
        hourly, read_ranges(spark, data_dir), min_share
    )
