"""Calibration and recalibration of solar sensors and rain gauges using per-station divisors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationqc.config import SENSOR_BY_MEASURE
from stationqc.functions.clock import date_from_day_of_year
from stationqc.functions.logic import any_of
from stationqc.functions.readings import is_sentinel, match_sentinel
from stationqc.operators.joins import join_lookup
from stationqc.operators.reshape import to_long
from stationqc.operators.selection import filter_not_null
from stationqc.operators.series import forward_fill
from stationqc.schemas import RECORD_KEY

SENSORS = ("solar", "rain")


def with_divisors(
    df: DataFrame,
    calibrations: DataFrame,
    spread_by: Sequence[str] = ("year", "day", "time"),
) -> DataFrame:
    """Add the station's `solar` and `rain` divisors, each null where the station has none."""
    return join_lookup(
        df, calibrations.select("sta", *SENSORS), ["sta"], "left", spread_by
    )


def get_divisor(sensor: str) -> Column:
    """Return the sensor's divisor column added by `with_divisors`, defaulting to 1 if null."""
    return F.coalesce(sensor, F.lit(1.0))


def calibrate(
    hourly: DataFrame,
    calibrations: DataFrame,
    sensors: Sequence[str] = SENSORS,
    keep_sentinels: bool = False,
) -> DataFrame:
    """Divide the readings of the given sensors by their station's divisors.

    In the published hourly tables, sentinel values are divided too and later fail the range check.
    Set `keep_sentinels` to leave them unchanged.
    """
    calibrated = {}
    for measure, sensor in SENSOR_BY_MEASURE.items():
        if sensor in sensors:
            value = F.col(measure)
            should_skip = is_sentinel(value) if keep_sentinels else F.lit(False)
            calibrated[measure] = F.when(should_skip, value).otherwise(
                value / get_divisor(sensor)
            )
    return (
        with_divisors(hourly, calibrations)
        .withColumns(calibrated)
        .select(hourly.columns)
    )


def calibrate_solar(
    hourly: DataFrame, calibrations: DataFrame, keep_sentinels: bool = False
) -> DataFrame:
    """Calibrate sol, maxsol and minsol only."""
    return calibrate(hourly, calibrations, ["solar"], keep_sentinels)


def calibrate_precip(
    hourly: DataFrame, calibrations: DataFrame, keep_sentinels: bool = False
) -> DataFrame:
    """Calibrate ppt only."""
    return calibrate(hourly, calibrations, ["rain"], keep_sentinels)


def find_corrupted_sentinels(hourly: DataFrame, calibrations: DataFrame) -> DataFrame:
    """Return the distinct cells that held a sentinel value before calibration divided it."""
    cell_structs = {
        name: F.struct(
            F.col(name).alias("stored_value"), _recover_sentinel(name).alias("sentinel")
        )
        for name in SENSOR_BY_MEASURE
    }
    annotated = with_divisors(hourly, calibrations).withColumns(cell_structs)
    cells = to_long(annotated, RECORD_KEY, list(cell_structs))
    return filter_not_null(
        cells.select(*RECORD_KEY, "variable", "value.*"), "sentinel"
    ).distinct()


def restore_sentinels(hourly: DataFrame, calibrations: DataFrame) -> DataFrame:
    """Reset the cells reported by `find_corrupted_sentinels` to their original sentinel values."""
    restored = {
        name: F.coalesce(_recover_sentinel(name), name) for name in SENSOR_BY_MEASURE
    }
    return (
        with_divisors(hourly, calibrations).withColumns(restored).select(hourly.columns)
    )


def recalibrate(
    hourly: DataFrame, calibrations: DataFrame, recalibrations: DataFrame
) -> DataFrame:
    """Deduplicate the hourly rows and replace the old divisors with those effective on each date.

    `solar_recal_id` and `rain_recal_id` identify the recalibrations applied. Nulls, sentinels
    (divided or not) and rows with an invalid date are left unchanged.
    """
    effective_recalibrations = get_effective_recalibrations(hourly, recalibrations)
    joined = with_divisors(hourly.distinct(), calibrations).join(
        effective_recalibrations, ["sta", "year", "day"], "left"
    )
    corrected = {}
    for measure, sensor in SENSOR_BY_MEASURE.items():
        stored_value = F.col(measure)
        raw_value = stored_value * get_divisor(sensor)
        is_reading = (
            match_sentinel(stored_value).isNull() & match_sentinel(raw_value).isNull()
        )
        corrected[measure] = F.coalesce(
            F.when(is_reading, raw_value / F.col(f"{sensor}_divisor")), stored_value
        )
    recal_id_columns = [f"{sensor}_recal_id" for sensor in SENSORS]
    return joined.withColumns(corrected).select(*hourly.columns, *recal_id_columns)


def get_effective_recalibrations(
    hourly: DataFrame, recalibrations: DataFrame
) -> DataFrame:
    """Return each sensor's effective recalibration for every station day that has at least one.

    This is an as-of join: the valid recalibration with the latest `valid_from` on or before the day
    applies, with ties broken by the highest `recal_id`. Recalibrations and days are unioned into
    one timeline and forward-filled, which avoids joining every day to every recalibration.
    """
    station_days = (
        hourly.select("sta", "year", "day")
        .distinct()
        .withColumn("date", date_from_day_of_year(F.col("year"), F.col("day")))
    )
    valid_recals = filter_not_null(recalibrations, "recal_id", "sta").filter(
        F.col("divisor") > 0
    )
    events = station_days.unionByName(
        valid_recals.withColumnRenamed("valid_from", "date"), allowMissingColumns=True
    )
    recal_aggs = {}
    for sensor in SENSORS:
        recal_id = F.when(F.col("sensor") == sensor, F.col("recal_id"))
        recal_aggs[f"{sensor}_recal_id"] = F.max(recal_id)
        recal_aggs[f"{sensor}_divisor"] = F.max_by("divisor", recal_id)
    timeline = (
        filter_not_null(events, "date")
        .groupBy("sta", "date")
        .agg(
            F.max("year").alias("year"),
            F.max("day").alias("day"),
            *(expr.alias(name) for name, expr in recal_aggs.items()),
        )
    )
    filled = forward_fill(
        timeline,
        ["sta"],
        F.unix_date("date"),
        {name: F.col(name) for name in recal_aggs},
    )
    has_recalibration = any_of(
        F.col(f"{sensor}_recal_id").isNotNull() for sensor in SENSORS
    )
    return filter_not_null(filled, "day").filter(has_recalibration).drop("date")


def _recover_sentinel(measure: str) -> Column:
    stored_value = F.col(measure)
    divisor = F.col(SENSOR_BY_MEASURE[measure])
    return F.when(~is_sentinel(stored_value), match_sentinel(stored_value * divisor))
