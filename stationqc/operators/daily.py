"""Daily aggregates and the two morning reports, built from the quality-checked hourly table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationqc.config import REPORT_DAYS, WINDY_THRESHOLD_MPH
from stationqc.functions.numbers import round_half_even, total
from stationqc.functions.wind import to_mph, vector_direction, vector_speed
from stationqc.operators.selection import (
    current_month_onward,
    filter_stations,
    filter_year,
    previous_day,
    trailing_days,
    filter_not_null,
)
from stationqc.operators.wind import wind_components

# Gust alert message templates; %d is the station number.
WINDY_MESSAGE = "IT WAS WINDY AT STATION %d! There were gusts >= {threshold:g} mph."
CALM_MESSAGE = "No, it was a pretty nice day at Station %d."


def aggregate_station_days(filtered: DataFrame, **aggregations: Column) -> DataFrame:
    """Compute the named aggregations per station and date, skipping rows with a null date."""
    agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
    return filter_not_null(filtered, "date").groupBy("sta", "date").agg(*agg_exprs)


def daily_weather(filtered: DataFrame) -> DataFrame:
    """Compute gust, temperature, rain and wind statistics per station and date, in stored units.

    Nulls are ignored. If all values are null, the rain total is 0 and every other statistic is
    null. The vector wind is the resultant of the mean east and north components.
    """
    east, north = F.avg("ue"), F.avg("un")
    return aggregate_station_days(
        wind_components(filtered),
        hours=F.count("*"),
        max_gust=F.max("maxw"),
        mean_temp=F.avg("airt"),
        min_temp=F.min("minair"),
        max_temp=F.max("maxair"),
        precip=total("ppt"),
        mean_wind=F.avg("ms"),
        vector_speed=vector_speed(east, north),
        vector_dir=vector_direction(east, north),
    )


def daily_vector_wind(filtered: DataFrame) -> DataFrame:
    """Select the resultant wind speed and direction from `daily_weather`."""
    return daily_weather(filtered).select("sta", "date", "vector_speed", "vector_dir")


def daily_precip(filtered: DataFrame) -> DataFrame:
    """Compute total precipitation and the non-null reading count per station and date."""
    return aggregate_station_days(
        filtered, precip_total_mm=total("ppt"), no_hrly_records=F.count("ppt")
    )


def station_coverage(filtered: DataFrame) -> DataFrame:
    """Return the first and last timestamp and the record count per station and year."""
    return filtered.groupBy("sta", "year").agg(
        F.min("dt").alias("min_date"),
        F.max("dt").alias("max_date"),
        F.count("*").alias("count"),
    )


def wind_report(
    filtered: DataFrame,
    as_of: date,
    stations: Sequence[int] | None = None,
    days: int = REPORT_DAYS,
) -> DataFrame:
    """Return daily weather for the days before `as_of`, with the report's units and column names."""
    recent = trailing_days(filter_stations(filtered, stations), as_of, days)
    # The direction column is in degrees despite its `_mph` suffix.
    report_columns = {
        "Station": F.col("sta"),
        "Date": F.col("date"),
        "Maximum_Daily_Wind_Speed_mph": to_mph(F.col("max_gust")),
        "Mean_Temperature_C": round_half_even(F.col("mean_temp"), 1),
        "Minimum_Temperature_C": round_half_even(F.col("min_temp"), 1),
        "Maximum_Temperature_C": round_half_even(F.col("max_temp"), 1),
        "Precipitation_mm": round_half_even(F.col("precip"), 3),
        "Mean_Wind_Speed_mph": to_mph(F.col("mean_wind")),
        "Mean_Vectored_Wind_Speed_mph": to_mph(F.col("vector_speed")),
        "Mean_Vectored_Wind_Direction_mph": round_half_even(F.col("vector_dir"), 2),
    }
    return daily_weather(recent).select(
        *(expr.alias(name) for name, expr in report_columns.items())
    )


def precip_report(
    filtered: DataFrame, as_of: date, stations: Sequence[int] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return station coverage for the year of `as_of` and daily rain from its month onward."""
    selected = filter_stations(filtered, stations)
    return (
        station_coverage(filter_year(selected, [as_of.year])),
        daily_precip(current_month_onward(selected, as_of)),
    )


def gust_alerts(
    filtered: DataFrame, as_of: date, threshold_mph: float = WINDY_THRESHOLD_MPH
) -> DataFrame:
    """Return each station's peak gust on the day before `as_of`, with a windy flag and a message.

    The flag uses the rounded gust shown in the report. All three columns are null if there are no
    gust readings, so a sensor outage is not reported as a calm day.
    """
    peak_gusts = aggregate_station_days(
        previous_day(filtered, as_of), max_gust_mph=to_mph(F.max("maxw"))
    )
    is_windy = F.col("max_gust_mph") >= threshold_mph
    windy_message = F.format_string(
        WINDY_MESSAGE.format(threshold=threshold_mph), "sta"
    )
    calm_message = F.format_string(CALM_MESSAGE, "sta")
    message = F.when(is_windy, windy_message).when(~is_windy, calm_message)
    return peak_gusts.withColumns({"is_windy": is_windy, "message": message})
