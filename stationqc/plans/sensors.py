"""Jobs that monitor station and sensor health, to plan repairs and assess data quality."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stationqc.config import REPORT_DATE
from stationqc.operators import sensors
from stationqc.operators.peers import find_peer_outliers
from stationqc.operators.quality import monthly_sensor_health
from stationqc.operators.rain import reconcile_rain
from stationqc.sources.tables import read_ranges, read_table


def sensor_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of valid readings per station, sensor and month."""
    hourly = read_table(spark, data_dir, "hourly_raw")
    return monthly_sensor_health(hourly, read_ranges(spark, data_dir))


def station_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each station's hourly records."""
    return sensors.find_record_gaps(read_table(spark, data_dir, "hourly_filtered"))


def sensor_outages(spark: SparkSession, data_dir: str, min_hours: int = 3) -> DataFrame:
    """Find intervals in which a sensor had no valid readings while its station kept logging."""
    filtered = read_table(spark, data_dir, "hourly_filtered")
    return sensors.sensor_outages(filtered, min_hours=min_hours)


def consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours with inconsistent readings, such as a mean above the maximum."""
    return sensors.find_order_violations(read_table(spark, data_dir, "hourly_filtered"))


def stuck_sensors(spark: SparkSession, data_dir: str, min_hours: int = 6) -> DataFrame:
    """Find sensors that report the same value for at least `min_hours` consecutive hours."""
    return sensors.find_stuck_runs(
        read_table(spark, data_dir, "hourly_filtered"), min_hours=min_hours
    )


def spike_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag temperature, humidity and pressure spikes relative to the surrounding hours' median."""
    return sensors.detect_spikes(read_table(spark, data_dir, "hourly_filtered"))


def peer_check(spark: SparkSession, data_dir: str, limit_c: float = 5.0) -> DataFrame:
    """Flag air temperatures that deviate from the hourly median of the site's other stations."""
    filtered = read_table(spark, data_dir, "hourly_filtered")
    return find_peer_outliers(
        filtered, read_table(spark, data_dir, "stations"), "airt", limit_c
    )


def battery_watch(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    low_volts: float = sensors.LOW_VOLTAGE_THRESHOLD,
) -> DataFrame:
    """Flag logger batteries whose voltage is low or is projected to be low within a week."""
    filtered = read_table(spark, data_dir, "hourly_filtered")
    return sensors.forecast_battery_voltage(filtered, report_date, low_volts=low_volts)


def rain_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each gauge's hourly rain with the calibrated hourly sum of its minute rain."""
    return reconcile_rain(
        read_table(spark, data_dir, "rain_raw"),
        read_table(spark, data_dir, "hourly_raw"),
        read_table(spark, data_dir, "calibrations"),
        read_ranges(spark, data_dir),
    )


def gap_interpolation(
    spark: SparkSession, data_dir: str, max_gap_hours: int = 3
) -> DataFrame:
    """Linearly interpolate short gaps in slowly changing measures and return the filled values."""
    filtered = read_table(spark, data_dir, "hourly_filtered")
    return sensors.interpolate_gaps(filtered, max_gap_hours=max_gap_hours)
