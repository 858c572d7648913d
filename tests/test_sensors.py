import statistics
from datetime import date, datetime, timedelta

import pytest

from stationqc.operators import peers, review, sensors
from stationqc.operators.series import BLOCK_SIZE
from tests.builders import (
    make_filtered_row,
    make_filtered_series,
    make_df,
    collect_sorted,
)

# Start three hours before a block boundary so that every test series spans multiple blocks.
START = datetime(1970, 1, 1) + timedelta(hours=437 * BLOCK_SIZE - 3)


def at(hours):
    return START + timedelta(hours=hours)


def make_series_df(spark, absent=(), **measures):
    rows = make_filtered_series(1, START, **measures)
    return make_df(
        spark, "hourly_filtered", [row for n, row in enumerate(rows) if n not in absent]
    )


def test_finds_gaps_between_records(spark):
    hours = [0, 1, 5, 3000]
    rows = [make_filtered_row(1, at(n)) for n in hours] + [
        make_filtered_row(1, at(2), dt=None)
    ]
    assert collect_sorted(
        sensors.find_record_gaps(make_df(spark, "hourly_filtered", rows))
    ) == [
        (1, at(2), at(4), 3),
        (1, at(6), at(2999), 2994),
    ]


def test_outages_end_at_missing_hour_and_exclude_sensors_with_no_readings(spark):
    df = make_series_df(
        spark, absent=[8], rh=[1, None, None, None, None, 1] + [None] * 6
    )
    assert collect_sorted(sensors.sensor_outages(df)) == [
        (1, "rh", at(1), at(4), 4, True),
        (1, "rh", at(9), at(11), 3, False),
    ]


def test_stuck_runs_require_six_consecutive_hours_of_same_value(spark):
    df = make_series_df(
        spark, absent=[15], ms=[0] * 6 + [2] * 6 + [3] * 9, rh=[None] * 21
    )
    assert collect_sorted(sensors.find_stuck_runs(df)) == [
        (1, "ms", at(0), at(5), 6, 0),
        (1, "ms", at(6), at(11), 6, 2),
    ]


def test_spike_detection_requires_four_neighbours_in_time_window(spark):
    df = make_series_df(
        spark,
        absent=[7, 8],
        airt=[1, 2, None, 30, 3, 4, None, 0, 0, 30, 0, 0, 0],
        bar=[800.1, 800.1, 800.1, 810.1] + [800.1] * 9,
    )
    assert collect_sorted(sensors.detect_spikes(df)) == [
        (1, at(3), "airt", 30, 2.5, 27.5)
    ]


def test_interpolates_short_gaps_of_null_values_or_missing_rows(spark):
    df = make_series_df(
        spark, absent=[3], vp=[None, 1, None, 0, None, 9, *[None] * 4, 2, None]
    )
    assert collect_sorted(sensors.interpolate_gaps(df), "dt", "value", "gap_hours") == [
        (at(2), 3, 3),
        (at(3), 5, 3),
        (at(4), 7, 3),
    ]


def test_battery_forecast_flags_declining_voltage_before_it_is_low(spark):
    voltages_by_station = {
        1: [12.6, 12.5, 12.4],
        2: [12.4, 12.4, 12.4],
        3: [11.0, 11.0, 99.0],
    }
    rows = [
        make_filtered_row(sta, datetime(2021, 2, day), bat=value)
        for sta, values in voltages_by_station.items()
        for day, value in enumerate(values, start=1)
    ]
    df = make_df(spark, "hourly_filtered", rows)
    for day, projected, needs_visit in [(5, 11.5, False), (6, 11.4, True)]:
        forecast_df = sensors.forecast_battery_voltage(df, date(2021, 2, day))
        assert collect_sorted(forecast_df, "sta", "projected", "needs_visit") == [
            (1, pytest.approx(projected), needs_visit),
            (2, pytest.approx(12.4, rel=1e-12), False),
        ]


def test_peer_median_excludes_current_row(spark):
    values_by_hour = {0: [5, 1, 1, 9], 1: [1, 2, 30], 2: [1, 30], 3: [4, 4, 4, 4, 8]}
    rows = [
        (1, at(n), sta, v)
        for n, values in values_by_hour.items()
        for sta, v in enumerate(values)
    ]
    readings_df = make_df(
        spark, "site_id INT, dt TIMESTAMP_NTZ, sta INT, airt DOUBLE", rows
    )
    assert collect_sorted(
        peers.with_peer_median(readings_df, "airt"), "dt", "sta", "peer_median"
    ) == [
        (at(n), sta, statistics.median(values[:sta] + values[sta + 1 :]))
        for n, values in values_by_hour.items()
        if len(values) > 2
        for sta in range(len(values))
    ]


def test_review_notes_flag_hourly_readings_within_their_interval(spark):
    far_future = datetime(2999, 1, 1)
    rows = make_filtered_series(1, START, airt=[1, 2, None, 4, 5], rh=[9] * 5)
    rows += [
        make_filtered_row(1, far_future, airt=6),
        make_filtered_row(1, at(5), dt=None, airt=7),
    ]
    notes = [
        (5, 1, " AirT ", at(0.5), at(3.5), "ends between hours"),
        (4, 1, "airt", at(3), None, "goes on"),
        (3, 1, "rh", at(3), at(1), "reversed"),
        (2, 1, "humidity", at(0), at(4), "unknown name"),
        (1, 1, "rh", None, at(4), "no start"),
    ]
    df = make_df(spark, "hourly_filtered", rows)
    flags_df = review.expand_notes_to_hours(df, make_df(spark, "review_notes", notes))
    assert collect_sorted(
        review.get_flagged_readings(df, flags_df), "dt", "value", "note_id", "notes"
    ) == [
        (at(1), 2, 5, 1),
        (at(3), 4, 4, 2),
        (at(4), 5, 4, 1),
        (far_future, 6, 4, 1),
    ]
    cleaned_df = review.nullify_flagged_readings(df, flags_df)
    assert collect_sorted(cleaned_df.filter("airt IS NOT NULL"), "airt") == [(1,), (7,)]
    assert collect_sorted(cleaned_df.drop("airt")) == collect_sorted(df.drop("airt"))
