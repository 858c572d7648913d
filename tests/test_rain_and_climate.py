from datetime import date, datetime, timedelta

from stationqc.operators import climate, rain, wind
from tests.builders import (
    make_filtered_row,
    make_filtered_series,
    make_df,
    make_raw_row,
    collect_sorted,
)

NEW_YEAR = datetime(2021, 1, 1)


def test_wet_minutes_drops_invalid_rows_and_deduplicates(spark):
    rows = [
        (1, 2020, 366, 2400, 0.5),
        (1, 2021, 1, 0, 0.25),
        (1, 2021, 1, 160, 1.0),
        (1, 2021, 1, 2401, 1.0),
        (1, 2021, 366, 5, 1.0),
        (1, 2021, 1, 5, -999.0),
        (1, 2021, None, 6, 1.0),
        (None, 2021, 1, 7, 1.0),
    ]
    assert collect_sorted(rain.wet_minutes(make_df(spark, "rain_raw", rows))) == [
        (1, NEW_YEAR, 0.5)
    ]


def test_gap_over_six_hours_starts_new_rain_event(spark):
    rows = [(1, 2020, 366, 2300, 1.0), (1, 2021, 1, 500, 3.0), (1, 2021, 1, 1101, 5.0)]
    events_df = rain.rain_events(
        make_df(spark, "rain_raw", rows),
        make_df(spark, "calibrations", [(1, None, 2.0)]),
    )
    columns = ("wet_minutes", "total_mm", "peak_minute_mm", "minutes_since_previous")
    assert collect_sorted(events_df, *columns) == [
        (1, 2.5, 2.5, 361),
        (2, 2.0, 1.5, None),
    ]


def test_peak_intensity_is_assigned_to_year_of_window_end(spark):
    rows = [(1, 2020, 366, 2357, 1.0), (1, 2021, 1, 2, 2.0), (1, 2021, 9, 2, 2.0)]
    peaks_df = rain.compute_peak_intensities(
        make_df(spark, "rain_raw", rows), durations=[5, 6]
    )
    window_end = datetime(2021, 1, 1, 0, 2)
    assert collect_sorted(peaks_df.filter("year = 2021").drop("sta", "year")) == [
        (5, 2.0, window_end, 24.0),
        (6, 3.0, window_end, 30.0),
    ]


def test_reconciliation_uses_end_inclusive_hourly_windows(spark):
    minute_rows = [(1, 2021, 1, time, 1.0) for time in (59, 100, 101, 201)]
    hourly_rows = [
        make_raw_row(1, 2021, 1, time, ppt=ppt)
        for time, ppt in [(100, 2.01), (200, 5), (400, 1)]
    ]
    reconciled_df = rain.reconcile_rain(
        make_df(spark, "rain_raw", minute_rows),
        make_df(
            spark,
            "hourly_raw",
            [*hourly_rows, *hourly_rows, make_raw_row(1, 2021, 1, 300, ppt=-999)],
        ),
        make_df(spark, "calibrations", []),
    )
    statuses = [row[1] for row in collect_sorted(reconciled_df, "dt", "status")]
    assert statuses == ["match", "mismatch", "no_hourly", "no_minutes"]


def test_rolling_totals_fill_missing_dates_and_reset_each_year(spark):
    ppt_by_dt = {datetime(2020, 12, 26): 1, datetime(2021, 1, 3): 2}
    rows = [make_filtered_row(1, dt, ppt=ppt) for dt, ppt in ppt_by_dt.items()]
    rolling_totals = collect_sorted(
        climate.rolling_precip(make_df(spark, "hourly_filtered", rows)).drop("sta")
    )
    assert len(rolling_totals) == 9
    assert rolling_totals[-4:] == [
        (date(2020, 12, 31), 0, 1, 1, 1, 1),
        (date(2021, 1, 1), 0, 1, 1, 0, 0),
        (date(2021, 1, 2), 0, 1, 1, 0, 0),
        (date(2021, 1, 3), 2, 0, 0, 2, 2),
    ]


def test_gauge_outage_ends_dry_spell_without_rain(spark):
    dry_day = [0] * 24
    outage_day = [0] * 19 + [None] * 5
    wet_day = [None] * 23 + [0.2]
    rows = make_filtered_series(
        1, NEW_YEAR, ppt=dry_day * 3 + outage_day + dry_day * 3 + wet_day + dry_day * 2
    )
    assert collect_sorted(
        climate.dry_spells(make_df(spark, "hourly_filtered", rows))
    ) == [
        (1, date(2021, 1, 1), date(2021, 1, 3), 3, False),
        (1, date(2021, 1, 5), date(2021, 1, 7), 3, True),
    ]


def test_wind_storms_group_stations_by_site(spark):
    gusts = [
        (1, 0, 21),
        (2, 3, 30),
        (1, 3, 30),
        (1, 6, 30),
        (2, 8, 20.11),
        (1, 10, 21),
        (3, 7, 50),
    ]
    rows = [
        make_filtered_row(sta, NEW_YEAR + timedelta(hours=n), maxw=gust)
        for sta, n, gust in gusts
    ]
    stations_df = make_df(spark, "stations", [(1, 9, "a"), (2, 9, "b"), (3, None, "c")])
    storms_df = wind.detect_wind_storms(
        make_df(spark, "hourly_filtered", rows), stations_df
    )
    assert collect_sorted(
        storms_df, "station_hours", "station_count", "peak_sta", "peak_dt"
    ) == [
        (1, 1, 1, datetime(2021, 1, 1, 10)),
        (4, 2, 1, datetime(2021, 1, 1, 3)),
    ]
