"""Tests for the logger line archive checks, using synthetic valid and malformed lines."""

from datetime import datetime

from stationqc.operators import downloads
from stationqc.plans.downloads import line_quarantine
from tests.builders import (
    DEFAULT_DOWNLOAD_TIME,
    make_download_rows,
    make_df,
    make_logger_line,
    collect_sorted,
    write_tables,
)

EARLIER_DOWNLOAD_TIME = datetime(2021, 2, 4, 23, 59)


def test_lines_are_accepted_or_quarantined_with_first_failure_reason(spark, tmp_path):
    valid_lines = [
        "1,2021,1,0,.254",
        make_logger_line("1,2020,366,2400", width=27, airt=-999),
    ]
    reason_by_line = {
        "  ": "blank",
        "x,2021,1,100": "bad_width",
        "1,-888,400,100,x": "bad_key",
        "1,2021,366,100,x": "bad_clock",
        "1,2021,1,160,1": "bad_clock",
        make_logger_line("1,2021,1,0", airt="x"): "off_hour",
        make_logger_line("1,2021,1,100", pan=""): "bad_value",
    }
    input_dir = write_tables(
        tmp_path / "data",
        logger_lines=make_download_rows("a", [*valid_lines, *reason_by_line]),
    )
    quarantined_df = line_quarantine(spark, input_dir, str(tmp_path))
    assert dict(collect_sorted(quarantined_df, "line", "reason")) == reason_by_line
    accepted_df = spark.read.parquet(str(tmp_path / "checked_lines" / "table=accepted"))
    assert {row.line for row in accepted_df.collect()} == set(valid_lines)


def test_delivery_status_uses_latest_download(spark):
    lines = make_download_rows("met1.dat", ["9,1"] * 9, EARLIER_DOWNLOAD_TIME)
    lines += make_download_rows(
        "met1.dat", ["1,1", "1.0,1", "2,1", "-999,1", "junk", ""]
    )
    lines += make_download_rows(
        "met3.dat", ["3,1"], EARLIER_DOWNLOAD_TIME
    ) + make_download_rows("MET4.dat", ["4,1"])
    stations = [
        (1, 1, "met1.dat"),
        (2, 1, "met1.dat"),
        (3, 1, "met3.dat"),
        (4, 1, "met4.dat"),
    ]
    input_dfs = make_df(spark, "logger_lines", lines), make_df(
        spark, "stations", stations
    )
    status_df = downloads.check_deliveries(*input_dfs, fresh_from=datetime(2021, 2, 5))
    assert collect_sorted(status_df) == [
        ("MET4.dat", None, 1, DEFAULT_DOWNLOAD_TIME, 1, 0, "unlisted"),
        ("met1.dat", 1, 2, DEFAULT_DOWNLOAD_TIME, 6, 1, "ok"),
        ("met1.dat", 2, 2, DEFAULT_DOWNLOAD_TIME, 6, 2, "ok"),
        ("met3.dat", 3, 1, EARLIER_DOWNLOAD_TIME, 1, 0, "stale"),
        ("met4.dat", 4, 0, None, 0, 0, "missing"),
    ]


def test_downloads_are_compared_by_exact_match_on_distinct_lines(spark):
    later_download_time = DEFAULT_DOWNLOAD_TIME.replace(microsecond=1)
    rows = make_download_rows(
        "f", ["a", "a", "b", ""], EARLIER_DOWNLOAD_TIME
    ) + make_download_rows("f", ["A", "b "])
    lines_df = make_df(
        spark,
        "logger_lines",
        rows + make_download_rows("f", ["b ", "a"], later_download_time),
    )
    assert collect_sorted(downloads.compare_downloads(lines_df)) == [
        ("f", EARLIER_DOWNLOAD_TIME, None, 3, 0, 0),
        ("f", DEFAULT_DOWNLOAD_TIME, EARLIER_DOWNLOAD_TIME, 2, 3, 0),
        ("f", later_download_time, DEFAULT_DOWNLOAD_TIME, 1, 1, 1),
    ]
    compacted_df = downloads.compact_downloads(lines_df).filter("line IN ('a', 'b')")
    assert collect_sorted(
        compacted_df, "line", "first_line_no", "copies", "in_newest"
    ) == [
        ("a", 1, 3, True),
        ("b", 3, 1, False),
    ]


def test_key_conflicts_compare_numerically_and_distinguish_null_from_sentinel(spark):
    lines_a = [
        make_logger_line("1,2021,1,100", ppt=0),
        make_logger_line("1,2021,1,200", rh="", bat=1),
    ]
    lines_b = [
        make_logger_line("1,2021,1,100", ppt="-0.0"),
        make_logger_line("1,2021,1,200", rh=-999),
    ]
    lines_df = make_df(
        spark,
        "logger_lines",
        make_download_rows("a", lines_a * 2) + make_download_rows("b", lines_b),
    )
    assert collect_sorted(downloads.find_key_conflicts(lines_df)) == [
        (1, 2021, 1, 200, 2, 3, 2, "rh,bat")
    ]
