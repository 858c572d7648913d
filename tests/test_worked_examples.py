"""Job tests on small synthetic inputs with hand-computed results: boundaries, ties and nulls."""

import math
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pytest import approx

from stationqc.cli import get_weather_jobs
from stationqc.operators import downloads
from tests.builders import (
    make_filtered_row,
    make_filtered_series,
    make_download_rows,
    get_file_mtimes,
    make_logger_line,
    make_raw_row,
    collect_sorted,
    write_tables,
)

NEW_YEAR = datetime(2021, 1, 1)
LINES = [
    make_logger_line("1,2021,1,100"),
    make_logger_line("1.0,2021,001,100"),
    make_logger_line("1,2021,1,100", rh=41),
    make_logger_line("1,2021,2,100", airt=20),
    make_logger_line("1,2021,1,130", airt=30),
    make_logger_line("1,2021,1,2500", airt=60, maxair="", minair=-888),
    "2,2021,1,200,0.5",
    make_logger_line("2,2021,1,200", airt=0.5),
    make_logger_line("x,2021,1,300"),
    "1,-999,1,1,0.5",
    "banner",
    "  ",
]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, options=None, **tables):
        return get_weather_jobs()[name](
            spark, write_tables(tmp_path / "data", **tables), **(options or {})
        )

    return run_job


@pytest.fixture
def on_lines(run):
    return lambda name, **options: run(
        name, options, logger_lines=make_download_rows("a.dat", LINES)
    )


def hours(count):
    return NEW_YEAR + timedelta(hours=count)


def make_undated_row(sta, **measures):
    return make_filtered_row(
        sta, NEW_YEAR, dt=None, date=None, day_of_year=400, **measures
    )


def make_temperature_rows(temps_by_station):
    series = (
        make_filtered_series(sta, NEW_YEAR, airt=values)
        for sta, values in temps_by_station.items()
    )
    return [row for rows in series for row in rows]


def site(*stations):
    return [(sta, 9, "file") for sta in stations]


def test_counts_by_year(on_lines):
    assert collect_sorted(on_lines("counts_by_year")) == [
        (None, 1, 1, 0),
        (-999, 1, 1, 0),
        (2021, 8, 1, 6),
    ]


def test_counts_by_station(on_lines):
    assert collect_sorted(on_lines("counts_by_station")) == [
        (None, 1, 1),
        (1, 5, 5),
        (2, 2, 0),
    ]


def test_counts_by_time(on_lines):
    assert collect_sorted(on_lines("counts_by_time")) == [
        (100, 2, 2),
        (130, 1, 0),
        (2500, 1, 1),
    ]


def test_coerce_numeric_parses_all_non_blank_lines(on_lines):
    actual = collect_sorted(on_lines("coerce_numeric"), "line_no", "X1", "X5", "X28")
    assert len(actual) == 11
    assert actual[-3:] == [
        (9, None, 10, 20),
        (10, 1, 0.5, None),
        (11, None, None, None),
    ]


def test_record_profile(on_lines):
    profile_rows = collect_sorted(on_lines("record_profile"))
    assert len(profile_rows) == 89
    assert [row for row in profile_rows if row[1] == "X5"] == [
        ("all", "X5", 1, 10, 0.5, 2.875, 10, approx(15.15), 17.5, 60),
        ("hourly", "X5", 0, 6, 10, 10, 15, approx(140 / 6), 27.5, 60),
        ("rain", "X5", 0, 1, 0.5, 0.5, 0.5, 0.5, 0.5, 0.5),
        ("year", "X5", 0, 8, 0.5, 7.625, 10, approx(141 / 8), 22.5, 60),
    ]


def test_daily_run_audit(run):
    superseded_rows = make_download_rows(
        "a.dat", [make_logger_line("7,2021,1,100")], NEW_YEAR
    )
    audit_df = run(
        "daily_run_audit",
        logger_lines=superseded_rows + make_download_rows("a.dat", LINES),
    )
    counts_by_section = {}
    for section, item, count in audit_df.collect():
        counts_by_section.setdefault(section, {})[item] = count
    stages = (
        "read deduplicated in_year hourly valid_key one_per_key on_the_hour".split()
    )
    assert counts_by_section == {
        "stage": dict(zip(stages, [11, 10, 8, 6, 5, 4, 3])),
        "duplicates": {"duplicates_removed": 1},
        "split": {"total_rows": 8, "rain_rows": 1, "hourly_rows": 6, "lost_rows": 1},
        "flags": {"out_of_range": 1, "missing": 1, "not_collected": 7},
        "year": {"2021": 8, "-999": 1, "NA": 1},
        "station": {"1": 5, "2": 2, "NA": 1},
        "station_hourly": {"1": 5, "2": 0, "NA": 1},
        "time": {"100": 2, "130": 1, "2500": 1},
    }


def test_audits_return_zero_counts_for_empty_input(run):
    assert (
        collect_sorted(run("daily_run_audit", logger_lines=[]), "row_count")
        == [(0,)] * 15
    )
    assert (
        collect_sorted(run("record_profile"), "null_count", "value_count", "q1")
        == [(0, 0, None)] * 89
    )


def test_column_profile(run):
    values = [-40, 0, 10, 50, 51, -999, None]
    rows = [
        make_raw_row(1, 2021, day, 100, airt=value) for day, value in enumerate(values)
    ]
    profile_df = run("column_profile", hourly_raw=rows + rows[:1])
    assert collect_sorted(profile_df.filter("variable IN ('airt', 'evap')")) == [
        ("filtered", "airt", 3, 4, -40, -10, 5, 5, 20, 50),
        ("filtered", "evap", 7, 0, None, None, None, None, None, None),
        ("raw", "airt", 1, 6, -999, -30, 5, approx(-928 / 6), 40, 51),
        ("raw", "evap", 0, 7, -888, -888, -888, -888, -888, -888),
    ]


EDGE_CASE_MEASURES = {
    "airt": 50,
    "maxair": 50.1,
    "minair": None,
    "rh": -999,
    "ms": -888,
    "bat": 1e9,
}


def test_flag_matrix(run):
    flags_df = run(
        "flag_matrix",
        hourly_raw=[make_raw_row(1, 2021, 400, 2500, **EDGE_CASE_MEASURES)] * 2,
    )
    assert collect_sorted(
        flags_df, *(f"{name}_flag" for name in EDGE_CASE_MEASURES)
    ) == [tuple("GRMMNG")]


def test_range_check_intermediate_steps(run):
    expected = (50, -999, None, -999, -888, 1e9)
    wide_df = run(
        "reset_out_of_range",
        hourly_raw=[make_raw_row(1, 2021, 1, 100, **EDGE_CASE_MEASURES)] * 2,
    )
    assert collect_sorted(wide_df, *EDGE_CASE_MEASURES) == [expected]
    split_rows = collect_sorted(
        run("split_unchecked"), "checked", "variable", "oor_max"
    )
    assert len(split_rows) == 24
    assert split_rows[:3] == [
        (False, "bat", None),
        (False, "pan", None),
        (True, "airt", 50),
    ]
    rejoined_rows = collect_sorted(run("rejoin_unchecked"), "variable", "value")
    assert (
        len(rejoined_rows) == 24
        and tuple(dict(rejoined_rows)[name] for name in EDGE_CASE_MEASURES) == expected
    )


def test_sensor_health(run):
    values = [50, -40, 50.1, None, -999, -888]
    rows = [
        make_raw_row(1, 2020, 32 + n, 2400, airt=value)
        for n, value in enumerate(values)
    ]
    health_df = run(
        "sensor_health", hourly_raw=[*rows, rows[0], make_raw_row(1, 2020, 32, 2500)]
    )
    assert collect_sorted(health_df.filter("variable IN ('airt', 'evap', 'bat')")) == [
        (1, 2020, 2, "airt", 2, 1, 1, 2, 0.4, 2 / (29 * 24)),
        (1, 2020, 2, "evap", 0, 6, 0, 0, None, 0),
    ]


def test_consistency_checks(run):
    rows = [
        make_undated_row(
            1, minair=6, airt=5, maxair=4, ms=3, maxw=3, minsol=9, maxsol=1
        )
    ]
    assert collect_sorted(run("consistency_checks", hourly_filtered=rows)) == [
        (1, 2021, 400, 0, "airt", "maxair", 5, 4),
        (1, 2021, 400, 0, "minair", "airt", 6, 5),
    ]


def test_climate_summary_weights_complete_days_equally(run):
    rows = make_filtered_series(
        1, NEW_YEAR, airt=[0] * 10 + [4] * 10, maxw=[20.115] * 20
    )
    rows += make_filtered_series(1, hours(24), airt=[8] * 24, maxw=[20.11] * 24)
    rows += make_filtered_series(1, datetime(2021, 2, 1), airt=[20] * 20)
    rows += make_filtered_series(
        1, datetime(2021, 3, 1), airt=[40] * 19, ppt=[0.5] * 19
    )
    assert collect_sorted(
        run("climate_summary", hourly_filtered=[*rows, make_undated_row(1, ppt=9)])
    ) == [
        (1, 2021, None, 4, 3, 10, approx(28 / 3), approx(32 / 3), 9.5, 1),
        (1, 2021, 1, 2, 2, 5, 4, 6, 0, 1),
        (1, 2021, 2, 1, 1, 20, 20, 20, 0, 0),
        (1, 2021, 3, 1, 0, None, None, None, 9.5, 0),
    ]


def test_diurnal_cycle_aggregates_across_years(run):
    rows = [
        make_filtered_row(1, datetime(2020, 1, 9, 5), airt=1),
        make_undated_row(1, airt=9),
    ]
    rows.append(make_filtered_row(1, datetime(2021, 1, 2, 5), airt=3, rh=40, bar=800))
    assert collect_sorted(run("diurnal_cycle", hourly_filtered=rows)) == [
        (1, "airt", 1, 5, 2, 2, approx(math.sqrt(2))),
        (1, "rh", 1, 5, 1, 40, None),
    ]


def test_station_extremes(run):
    daily_highs = enumerate([5, 9, 5, 5])
    rows = [
        make_filtered_row(1, hours(24 * day), maxair=high, ppt=0)
        for day, high in daily_highs
    ]
    rows += make_filtered_series(1, hours(1), minair=[-3, -7], ppt=[0.1, 0.2]) + [
        make_undated_row(1, maxw=30)
    ]
    assert collect_sorted(run("station_extremes", hourly_filtered=rows)) == [
        (1, "coldest", 1, date(2021, 1, 1), -7),
        (1, "hottest", 1, date(2021, 1, 2), 9),
        (1, "hottest", 2, date(2021, 1, 1), 5),
        (1, "hottest", 3, date(2021, 1, 3), 5),
        (1, "wettest", 1, date(2021, 1, 1), 0.3),
    ]


def test_plot_envelopes_use_monday_to_sunday_weeks(run):
    rows = make_filtered_series(1, hours(66), bat=[None, 12, 14, 11, 14, 11, 13]) + [
        make_undated_row(1, bat=99)
    ]
    assert collect_sorted(run("plot_envelopes", hourly_filtered=rows)) == [
        (1, "bat", date(2020, 12, 28), 5, 12, 11, 11, hours(69), 14, hours(68)),
        (1, "bat", date(2021, 1, 4), 1, 13, 13, 13, hours(72), 13, hours(72)),
    ]


def test_station_series_is_written_in_sorted_order(run, tmp_path):
    readings = [(7, 5000, 3), (42, 0, 9), (7, 0, None), (3, 9, 4), (7, -1, 1)]
    rows = [
        make_filtered_row(sta, hours(n), bar=value) for sta, n, value in readings
    ] + [make_undated_row(7)]
    series_df = run(
        "station_series", {"output_dir": str(tmp_path / "out")}, hourly_filtered=rows
    )
    expected = [(3, hours(9), 1, 4), (7, hours(-1), 1, 1), (7, hours(0), 2, None)]
    expected.append((7, hours(5000), 3, 3))
    rows_per_file = (
        pq.read_table(path).to_pylist()
        for path in sorted(get_file_mtimes(tmp_path / "out"))
    )
    assert (
        collect_sorted(series_df)
        == [tuple(row.values()) for file_rows in rows_per_file for row in file_rows]
        == expected
    )


def test_long_observations(run):
    long_df = run(
        "long_observations", hourly_filtered=[make_undated_row(1, airt=5, bat=12)]
    )
    actual = collect_sorted(long_df, "variable", "value", "oor_max", "oor_min")
    assert len(actual) == 24
    assert actual[:3] == [
        ("airt", 5, 50, -40),
        ("bar", None, 1030, 0),
        ("bat", 12, None, None),
    ]


def test_peer_check_flags_only_deviations_above_five_degrees(run):
    temps_by_station = {
        1: [5.2, 5.21, 30],
        2: [0.1, 0.1, 0],
        3: [0.3, 0.3, None],
        4: [40, 40, 40],
    }
    rows = make_temperature_rows(temps_by_station)
    flagged_df = run(
        "peer_check", hourly_filtered=rows, stations=[*site(1, 2, 3), (4, None, "file")]
    )
    assert collect_sorted(flagged_df) == [(1, hours(1), 9, 5.21, 2, approx(0.2), 5.01)]


def test_solar_gain_fit(run):
    rows = make_filtered_series(1, NEW_YEAR, sol=[38, 42] * 12 + [400])
    for sta in (2, 3):
        rows += make_filtered_series(sta, NEW_YEAR, sol=[50] * 24 + [49.9])
    fit_df = run(
        "solar_gain_fit",
        hourly_filtered=rows,
        stations=site(1, 2, 3),
        calibrations=[(1, 2, None)],
    )
    assert collect_sorted(fit_df) == [
        (1, 2021, 24, approx(0.8), approx(2), approx(1.6))
    ]


def test_peer_regression_imputes_from_best_available_peer(run):
    base_temps = [float(n % 10) for n in range(100)]
    temps_by_station = {
        1: [2 * value + 1 for value in base_temps] + [None, None, None],
        2: [*base_temps, 4, None, None],
        3: [*base_temps, 5, 6, None],
        4: [None, *base_temps[1:], 7, 7, 7],
    }
    rows = make_temperature_rows(temps_by_station)
    estimates_df = run(
        "peer_regression_fill", hourly_filtered=rows, stations=site(1, 2, 3, 4)
    )
    assert collect_sorted(estimates_df.filter("sta = 1")) == [
        (1, hours(100), 2, 100, approx(1), approx(9)),
        (1, hours(101), 3, 100, approx(1), approx(13)),
    ]


def test_frequent_fault_codes_count_duplicate_rows(run):
    values = [-6999] * 92 + [7999] * 5 + [51] * 3 + [50, -999, -888, None] * 30
    rows = [
        make_raw_row(1, 2021, values.index(value), 100, airt=value) for value in values
    ]
    fault_codes = collect_sorted(run("frequent_fault_codes", hourly_raw=rows))
    assert fault_codes == [("airt", -6999, 100, 92), ("airt", 7999, 100, 5)]


def test_backfill_is_idempotent(on_lines, tmp_path):
    for _ in range(2):
        backfill_df = on_lines("lossless_backfill", output_dir=str(tmp_path / "out"))
        actual = collect_sorted(backfill_df, "sta", "day", "time", "rh")
        assert actual == [
            (1, 1, 100, 40),
            (1, 1, 2500, 40),
            (1, 2, 100, 40),
            (2, 1, 200, 40),
        ]


def test_daily_weather_is_partitioned_by_year(run, tmp_path):
    rows = make_filtered_series(1, hours(-1), ppt=[1, 2])
    run("daily_weather", {"output_dir": str(tmp_path)}, hourly_filtered=rows)
    precip_by_partition = {
        path.parent.name: pq.read_table(path)["precip"].to_pylist()
        for path in get_file_mtimes(tmp_path / "daily_weather")
    }
    assert precip_by_partition == {"year=2020": [1], "year=2021": [2]}


def test_compaction_is_not_published_on_data_loss(on_lines, tmp_path, monkeypatch):
    output_dir = tmp_path / "out"
    on_lines("download_compaction", output_dir=str(output_dir))
    mtimes_before = get_file_mtimes(output_dir)
    original_compact = downloads.compact_downloads
    monkeypatch.setattr(
        downloads,
        "compact_downloads",
        lambda lines_df: original_compact(lines_df).limit(3),
    )
    with pytest.raises(RuntimeError, match="3 of 12 lines"):
        on_lines("download_compaction", output_dir=str(output_dir))
    assert get_file_mtimes(output_dir) == mtimes_before


def test_screening_validates_original_values_and_logs_rejections(spark, run, tmp_path):
    rows = make_filtered_series(
        1, NEW_YEAR, airt=[1, 2, 1, 30, 1, 2], maxair=[5] * 6, rh=[40] * 6
    )
    rows += [make_filtered_row(sta, hours(3), airt=sta) for sta in (2, 3, 4)] + [
        make_undated_row(1, vms=2, ms=1)
    ]
    notes = [
        (1, 1, " AIRT", hours(3), hours(3), None),
        (2, 1, "bar", NEW_YEAR, None, None),
    ]
    tables = {
        "hourly_filtered": rows,
        "stations": site(1, 2, 3, 4),
        "review_notes": notes,
    }
    screened_df = run("screened_hourly_build", {"output_dir": str(tmp_path)}, **tables)
    all_reasons = "airt:note,airt:order,airt:peer,airt:spike,maxair:order,rh:stuck"
    assert collect_sorted(
        screened_df.filter("hour IN (0, 3) AND sta < 3"), "airt", "rh", "ms", "rejected"
    ) == [
        (None, None, None, all_reasons),
        (None, None, None, "ms:order,vms:order"),
        (1, None, None, "rh:stuck"),
        (2, None, None, ""),
    ]
    log_df = spark.read.parquet(str(tmp_path / "screening_log"))
    assert collect_sorted(log_df, "variable", "value", "reasons") == [
        ("airt", 30, "note,order,peer,spike"),
        ("maxair", 5, "order"),
        ("ms", 1, "order"),
        *[("rh", 40, "stuck")] * 6,
        ("vms", 2, "order"),
    ]
