"""Tests for the cleaning rules, using thirteen synthetic lines that each exercise one rule."""

from datetime import date, datetime

import pytest

from stationqc.config import CALIBRATION_DIVISORS
from stationqc.operators import audit, logs, quality, records
from stationqc.operators.parsing import parse_logger_records
from stationqc.operators.reshape import to_long, to_wide
from stationqc.operators.selection import filter_year
from stationqc.operators.stages import process_raw
from stationqc.schemas import FIELD_LABELS, HOUR_KEY
from tests.builders import (
    make_download_rows,
    make_df,
    make_logger_line,
    make_raw_row,
    collect_sorted,
)

STATION_40_LINES = [
    make_logger_line("40,2021,1,100"),
    make_logger_line("40,2021,1,100"),
    make_logger_line("40,2021,1,100", airt=9),
    "40,2021,1,101,0.254",
    make_logger_line("40,2021,1,130"),
    make_logger_line("40,2021,1,200", airt=50, maxair=50.1, sm10=0, bat=9999),
    make_logger_line("40,2021,1,300", rh="abc", ppt=-999, sol=-888, pan=-999),
    "40,2021,1,400,0.254",
    make_logger_line("40,2021,1,400", airt=0.254),
    make_logger_line("40,2020,366,2400"),
    make_logger_line("40,2021,-999,500"),
    make_logger_line("40,2021,365,2400", ppt=98),
]
STATION_42_LINES = [make_logger_line("42,2021,73,300", width=27, airt="NAN")]


@pytest.fixture(scope="module")
def lines(spark):
    rows = make_download_rows("met40.dat", STATION_40_LINES) + make_download_rows(
        "met42.dat", STATION_42_LINES
    )
    return make_df(spark, "logger_lines", rows[::-1])


@pytest.fixture(scope="module")
def parsed(lines):
    return parse_logger_records(lines)


@pytest.fixture(scope="module")
def divisors(spark):
    return make_df(spark, "calibrations", CALIBRATION_DIVISORS)


@pytest.fixture(scope="module")
def hourly(spark, parsed, divisors):
    hourly_df = records.build_hourly_table(filter_year(parsed, [2021]), divisors)
    return make_df(spark, "hourly_raw", collect_sorted(hourly_df))


def test_audits_count_rows_dropped_at_each_stage(parsed):
    counts = collect_sorted(
        audit.count_records_by_stage(parsed, [2021]), "step", "row_count"
    )
    assert counts == list(enumerate([13, 12, 11, 8, 7, 6, 5], start=1))
    assert collect_sorted(audit.count_duplicates(parsed)) == [(13, 12, 1)]
    assert collect_sorted(audit.reconcile_split(filter_year(parsed, [2021]))) == [
        (11, 2, 8, 1, "No")
    ]


def test_audits_return_zero_counts_for_empty_input(spark):
    empty_df = parse_logger_records(
        make_df(spark, "logger_lines", make_download_rows("a.dat", ["  "]))
    )
    assert collect_sorted(audit.count_duplicates(empty_df)) == [(0, 0, 0)]
    assert collect_sorted(audit.reconcile_split(empty_df)) == [(0, 0, 0, 0, "Yes")]
    assert (
        collect_sorted(audit.count_records_by_stage(empty_df, [2021]), "row_count")
        == [(0,)] * 7
    )
    profile_df = audit.profile_columns(make_df(spark, "hourly_raw", []))
    assert (
        collect_sorted(profile_df, "null_count", "value_count", "q1")
        == [(0, 0, None)] * 48
    )


def test_hourly_table_keeps_first_record_per_key_and_calibrates_sentinels(hourly):
    assert collect_sorted(hourly, "sta", "time", "airt", "rh", "ppt", "sol", "pan") == [
        (40, 100, 10, 40, 0, 100 / 1.0117, 20),
        (40, 200, 50, 40, 0, 100 / 1.0117, 20),
        (40, 300, 10, -999, -999 / 0.975, -888 / 1.0117, -999),
        (40, 2400, 10, 40, 98 / 0.975, 100 / 1.0117, 20),
        (42, 300, -999, 40, 0, 100 / 1.014, -999),
    ]


def test_process_raw_reports_split_mismatch_without_failing(
    spark, parsed, divisors, hourly
):
    deduped_df = records.deduplicate_with_counts(
        filter_year(parsed.union(parsed), [2021])
    )
    tables = process_raw(deduped_df, divisors, make_df(spark, "field_names", []))
    assert collect_sorted(tables.split_check) == [(11, 2, 8, 1, "No")]
    assert collect_sorted(tables.hourly) == collect_sorted(hourly)
    assert collect_sorted(tables.rain) == [
        (40, 2021, 1, 101, 0.254),
        (40, 2021, 1, 400, 0.254),
    ]


def test_lossless_build_keeps_sentinels_and_records_matching_minute_rain(
    parsed, divisors
):
    hourly_df = records.build_hourly_table(
        parsed, divisors, lossless=True, keep_sentinels=True
    )
    rows = collect_sorted(
        hourly_df.filter("day = 1 AND time >= 300"), "time", "airt", "ppt", "sol"
    )
    assert rows == [(300, 10, -999, -888), (400, 0.254, 0, 100 / 1.0117)]


def test_dedup_keeps_next_record_when_first_matches_minute_rain(spark):
    raw_lines = [
        make_logger_line("1,2021,1,100", airt="junk"),
        make_logger_line("1,2021,1,100", airt=7),
        make_logger_line("1,2021,1,100", airt=6),
        "1,2021,1,100",
    ]
    parsed_df = parse_logger_records(
        make_df(spark, "logger_lines", make_download_rows("a.dat", raw_lines))
    )
    non_rain_df = records.exclude_minute_rain(
        parsed_df, records.extract_minute_rain(parsed_df)
    )
    assert collect_sorted(records.deduplicate_hourly_records(parsed_df), "airt") == [
        (7,)
    ]
    assert collect_sorted(records.dedup_first_by_key(non_rain_df), "airt") == [(7,)]


def test_preview_includes_exact_duplicates_only_for_kind_all(lines):
    preview_rows = collect_sorted(
        audit.preview_records(lines, [2021], n=3), "kind", "position", "line_no"
    )
    assert preview_rows == [
        *[("all", 1, 1), ("all", 2, 2), ("all", 3, 3)],
        *[("hourly", 1, 1), ("hourly", 2, 3), ("hourly", 3, 5)],
        *[("rain", 1, 4), ("rain", 2, 8)],
    ]


def test_sentinel_logs_cover_every_measure_but_miss_calibrated_sentinels(spark, hourly):
    field_names_df = make_df(
        spark, "field_names", [(FIELD_LABELS[name], name) for name in ("airt", "pan")]
    )
    missing_df = logs.missing_value_log(hourly, field_names_df)
    assert collect_sorted(missing_df, "X1", "variable", "variable_name") == [
        (40, "X28", "pan"),
        (40, "X8", None),
        (42, "X28", "pan"),
        (42, "X5", "airt"),
    ]
    assert logs.not_collected_log(hourly, field_names_df).count() == 10


def test_range_checks_are_inclusive_and_skip_logger_measures(hourly):
    columns = ("hour", "airt", "maxair", "sm10", "sol", "evap", "bat")
    predicate = "sta = 40 AND hour IN (1, 2)"
    assert collect_sorted(
        quality.build_filtered_table(hourly).filter(predicate), *columns
    ) == [
        (1, 50, None, None, 100 / 1.0117, None, 9999),
        (2, 10, 12, 1, None, None, 12.5),
    ]
    assert collect_sorted(
        quality.build_filtered_sentinel_table(hourly).filter(predicate), *columns
    ) == [
        (1, 50, -999, -999, 100 / 1.0117, -888, 9999),
        (2, 10, 12, 1, -999, -888, 12.5),
    ]


def test_error_log_has_three_disjoint_categories(hourly):
    flag_columns = ("out_of_range_flag", "missing_flag", "not_collected_flag")
    counts_df = logs.error_log(hourly.union(hourly)).groupBy(*flag_columns).count()
    assert collect_sorted(counts_df) == [(0, 0, 1, 10), (0, 1, 0, 2), (1, 1, 0, 5)]


def test_empty_ranges_disable_range_checks(hourly):
    assert logs.error_log(hourly, {}).count() == 0
    assert (50.1,) in collect_sorted(quality.build_filtered_table(hourly, {}), "maxair")


def test_derive_timestamp_returns_hour_start_or_null_if_invalid(spark):
    cases = {
        (2020, 60, 100): (date(2020, 2, 29), 0, datetime(2020, 2, 29)),
        (2021, 0, 100): (None, 0, None),
        (2021, 1, -100): (date(2021, 1, 1), -2, None),
        (2021, 1, 2500): (date(2021, 1, 1), 24, None),
        (2021, 73, 300): (date(2021, 3, 14), 2, datetime(2021, 3, 14, 2)),
        (2021, 365, 2400): (date(2021, 12, 31), 23, datetime(2021, 12, 31, 23)),
        (2021, 366, 100): (None, 0, None),
        (2100, 366, 100): (None, 0, None),
        (2**31 - 1, -(2**31), 100): (None, 0, None),
    }
    timestamped_df = quality.derive_timestamp(
        make_df(spark, "hourly_raw", [make_raw_row(1, *k) for k in cases])
    )
    rows = collect_sorted(timestamped_df, "year", "day", "time", "date", "hour", "dt")
    assert {row[:3]: row[3:] for row in rows} == cases


def test_to_long_and_to_wide_round_trip(hourly):
    filtered_df = quality.build_filtered_table(hourly)
    assert collect_sorted(to_wide(to_long(filtered_df))) == collect_sorted(filtered_df)


def test_to_wide_raises_on_duplicate_variable(hourly):
    long_df = to_long(quality.build_filtered_table(hourly))
    duplicated_df = long_df.union(long_df.filter("sta = 42 AND variable = 'rh'"))
    with pytest.raises(Exception, match="a variable occurs twice"):
        to_wide(duplicated_df, keys=HOUR_KEY).count()
