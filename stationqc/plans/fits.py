"""Statistical fits for assessing sensors and correcting or imputing their readings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationqc.config import NETWORK_START, REPORT_TIME
from stationqc.models import clipping, homogenization, mahalanobis, peer_lines, shifts
from stationqc.models.completion import impute_series
from stationqc.models.offsets import fit_offsets
from stationqc.models.solar_gain import fit_solar_gain
from stationqc.models.weibull import fit_weibull
from stationqc.operators.peers import get_site_readings
from stationqc.operators.selection import filter_not_null
from stationqc.sources.products import write_table
from stationqc.sources.scratch import resolve_output_root
from stationqc.sources.tables import read_ranges, read_table


def clipped_bounds(
    spark: SparkSession, data_dir: str, sigmas: float = 3.0
) -> DataFrame:
    """Fit per-station sigma-clipped pressure and battery bounds; the fixed ranges are too wide."""
    return clipping.fit_sigma_clipped_bounds(
        read_table(spark, data_dir, "hourly_filtered"), sigmas=sigmas
    )


def wind_weibull_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Weibull wind speed model per station, to compare exposure and estimate extremes."""
    return fit_weibull(read_table(spark, data_dir, "hourly_filtered"))


def multivariate_outliers(
    spark: SparkSession, data_dir: str, threshold: float = 20.0
) -> DataFrame:
    """Flag hours whose temperatures and humidity are joint outliers by Mahalanobis distance."""
    filtered_df = read_table(spark, data_dir, "hourly_filtered")
    return mahalanobis.find_multivariate_outliers(filtered_df, limit=threshold)


def station_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each thermometer's constant bias relative to the other stations at its site."""
    return fit_offsets(_load_site_readings(spark, data_dir, "airt"))


def solar_gain_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each solar sensor's gain relative to its peers and propose a calibration divisor."""
    readings_df = _load_site_readings(spark, data_dir, "sol")
    return fit_solar_gain(readings_df, read_table(spark, data_dir, "calibrations"))


def level_shifts(
    spark: SparkSession, data_dir: str, min_shift_c: float = 1.0
) -> DataFrame:
    """Detect level shifts in station temperature relative to the site, e.g. from a moved probe."""
    differences_df = shifts.compute_daily_differences(
        _load_site_readings(spark, data_dir, "airt")
    )
    shifts_df = shifts.detect_level_shifts(differences_df, min_shift_c)
    return shifts_df.select("sta", "shift_date", "shift_c", "days_before", "days_after")


def homogenize_temperature(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_shift_c: float = 1.0,
) -> DataFrame:
    """Adjust each temperature series for probe changes, using the current probe as the baseline.

    Writes the detected breakpoints. Returns every timestamped hour with the observed `airt`,
    `adjustment_c` and their sum `airt_homogenized`. Stations with too few peers are not adjusted.
    """
    detected_df = homogenization.detect_breakpoints(
        _load_site_readings(spark, data_dir, "airt"), min_shift_c
    )
    breakpoints_df = write_table(
        detected_df, resolve_output_root(spark, output_dir), "temperature_breaks"
    )
    timestamped_df = filter_not_null(
        read_table(spark, data_dir, "hourly_filtered"), "dt"
    )
    adjusted_df = homogenization.with_adjustment(
        timestamped_df.select("sta", "dt", "airt"), breakpoints_df
    )
    return adjusted_df.withColumn(
        "airt_homogenized", F.col("airt") + F.col("adjustment_c")
    )


def peer_regression_fill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and write linear regressions between a site's thermometers, then impute missing values."""
    filtered_df = read_table(spark, data_dir, "hourly_filtered")
    stations_df = read_table(spark, data_dir, "stations")
    fitted_df = peer_lines.fit_peer_regressions(filtered_df, stations_df)
    regressions_df = write_table(
        fitted_df, resolve_output_root(spark, output_dir), "peer_lines"
    )
    return peer_lines.estimate_from_peers(filtered_df, stations_df, regressions_df)


def complete_hourly_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: datetime = NETWORK_START,
    until: datetime = REPORT_TIME,
) -> DataFrame:
    """Write a gap-filled hourly series of the main measures, with the source of every value.

    Values are imputed only within [`since`, `until`). Rows outside that range are left as observed.
    """
    imputed_df = impute_series(
        read_table(spark, data_dir, "hourly_filtered"),
        read_table(spark, data_dir, "stations"),
        read_ranges(spark, data_dir),
        since,
        until,
    )
    return write_table(
        imputed_df, resolve_output_root(spark, output_dir), "hourly_complete"
    )


def _load_site_readings(spark: SparkSession, data_dir: str, variable: str) -> DataFrame:
    filtered_df = read_table(spark, data_dir, "hourly_filtered")
    return get_site_readings(
        filtered_df, read_table(spark, data_dir, "stations"), variable
    )
