from datetime import date, datetime

import pytest

from stationqc.operators import daily, wind
from stationqc.operators.selection import current_month_onward, trailing_days
from tests.builders import (
    make_filtered_row,
    make_filtered_series,
    make_df,
    collect_sorted,
)

AS_OF = date(2021, 6, 15)
YESTERDAY = datetime(2021, 6, 14)


@pytest.fixture(scope="module")
def two_stations(spark):
    station_49_rows = make_filtered_series(
        49,
        YESTERDAY,
        airt=[20, 24],
        minair=[18, 21],
        maxair=[22, 27],
        ppt=[0.254, 0.508],
        ms=[3, 5],
        vms=[2, 2],
        dir=[350, 30],
        maxw=[20.115, 10],
    )
    station_50_row = make_filtered_row(
        50, YESTERDAY, airt=25, minair=23, maxair=28, ms=4, vms=3, dir=270, maxw=20.11
    )
    return make_df(
        spark,
        "hourly_filtered",
        [*station_49_rows, station_50_row, make_filtered_row(51, YESTERDAY)],
    )


def test_wind_report(two_stations):
    day = YESTERDAY.date()
    assert collect_sorted(daily.wind_report(two_stations, AS_OF)) == [
        (49, day, 45.0, 22.0, 18.0, 27.0, 0.762, 8.95, 4.2, 10.0),
        (50, day, 44.98, 25.0, 23.0, 28.0, 0.0, 8.95, 6.71, 270.0),
        (51, day, None, None, None, None, 0.0, None, None, None),
    ]
    assert collect_sorted(
        daily.wind_report(two_stations, AS_OF, stations=[50]), "Station"
    ) == [(50,)]


def test_gust_alerts_use_rounded_gust_and_are_null_without_readings(two_stations):
    assert collect_sorted(
        daily.gust_alerts(two_stations, AS_OF), "sta", "is_windy", "message"
    ) == [
        (49, True, "IT WAS WINDY AT STATION 49! There were gusts >= 45 mph."),
        (50, False, "No, it was a pretty nice day at Station 50."),
        (51, None, None),
    ]
    low_threshold_alert = (
        daily.gust_alerts(two_stations, AS_OF, threshold_mph=30.5)
        .filter("sta = 50")
        .first()
    )
    assert low_threshold_alert.message.endswith("gusts >= 30.5 mph.")


def test_precip_report_counts_only_non_null_readings(two_stations):
    coverage_df, precip_df = daily.precip_report(two_stations, AS_OF, stations=[49, 50])
    assert collect_sorted(coverage_df, "sta", "max_date", "count") == [
        (49, datetime(2021, 6, 14, 1), 2),
        (50, YESTERDAY, 1),
    ]
    assert collect_sorted(precip_df, "sta", "precip_total_mm", "no_hrly_records") == [
        (49, 0.762, 2),
        (50, 0, 0),
    ]


def test_wind_report_rounds_half_to_even_and_reports_north_as_zero(spark):
    rows = make_filtered_series(
        1, YESTERDAY, airt=[0.1, 0.2], vms=[3, 3], dir=[350, 10]
    )
    rows += make_filtered_series(
        2, YESTERDAY, airt=[0.2, 0.3], vms=[3, 3], dir=[90, 270]
    )
    report_df = daily.wind_report(make_df(spark, "hourly_filtered", rows), AS_OF)
    columns = ("Mean_Temperature_C", "Mean_Vectored_Wind_Direction_mph")
    assert collect_sorted(report_df, *columns) == [(0.2, 0.0), (0.2, 0.0)]


def test_sectors_wrap_around_north(spark):
    rows = make_filtered_series(
        1, YESTERDAY, dir=[5, 365, -5, 5.1, 15], vms=[0, 1, 1.01, 2, 2]
    )
    frequency_df = wind.wind_frequency(make_df(spark, "hourly_filtered", rows))
    assert collect_sorted(frequency_df, "sector", "speed_bin", "hours") == [
        (10, 2, 2),
        (350, 2, 1),
        (360, 1, 2),
    ]


def test_prevailing_direction_excludes_calm_hours(spark):
    rows = make_filtered_series(1, YESTERDAY, dir=[90, 90, 20, 10], vms=[0, 0, 1, 1])
    rows += make_filtered_series(2, YESTERDAY, dir=[90], vms=[0])
    wind_rose_df = wind.compute_wind_rose(make_df(spark, "hourly_filtered", rows))
    assert collect_sorted(
        wind_rose_df.filter("prevailing"), "sta", "sector", "share"
    ) == [(1, 10, 0.25)]


def test_report_periods(spark):
    days = [
        (2020, 12, 26),
        (2020, 12, 27),
        (2021, 1, 2),
        (2021, 1, 3),
        (2021, 7, 1),
        (2022, 1, 1),
    ]
    df = make_df(
        spark, "hourly_filtered", [make_filtered_row(1, datetime(*day)) for day in days]
    )
    as_of = date(2021, 1, 3)
    assert collect_sorted(trailing_days(df, as_of), "date") == [
        (date(*day),) for day in days[1:3]
    ]
    assert collect_sorted(current_month_onward(df, as_of), "date") == [
        (date(*d),) for d in days[2:5]
    ]
