"""Tests for refreshing, merging and correcting stored tables, using synthetic logger lines."""

from datetime import date, datetime

from stationqc.operators import calibration
from stationqc.plans import archive
from tests.builders import (
    make_filtered_row,
    make_download_rows,
    get_file_mtimes,
    make_df,
    make_logger_line,
    make_raw_row,
    collect_sorted,
    write_tables,
)

EARLIER_DOWNLOAD_TIME = datetime(2021, 2, 1)


def test_refresh_overwrites_only_requested_year_partitions(spark, tmp_path):
    existing_rows = [
        make_filtered_row(7, datetime(year, 5, 1), airt=1)
        for year in (2019, 2020, 2021)
    ]
    lines = make_download_rows(
        "met8.dat", [make_logger_line("8,2021,9,100")], EARLIER_DOWNLOAD_TIME
    )
    lines += make_download_rows(
        "met8.dat", [make_logger_line("8,2020,1,100"), make_logger_line("8,2021,1,100")]
    )
    input_dir = write_tables(
        tmp_path / "data", hourly_filtered=existing_rows, logger_lines=lines
    )
    output_dir = tmp_path / "out"

    def refresh(*years):
        return collect_sorted(
            archive.refresh_year(spark, input_dir, str(output_dir), years),
            "year",
            "sta",
            "month",
        )

    assert refresh(2021) == [(2019, 7, 5), (2020, 7, 5), (2021, 8, 1)]
    mtimes_before = get_file_mtimes(output_dir / "filtered_archive" / "year=2020")
    assert refresh(2019, 2021) == [(2020, 7, 5), (2021, 8, 1)]
    assert (
        get_file_mtimes(output_dir / "filtered_archive" / "year=2020") == mtimes_before
    )


def test_previous_refreshes_persist_without_success_markers(spark, tmp_path):
    existing_rows = [
        make_filtered_row(7, datetime(year, 5, 1)) for year in (2020, 2021)
    ]
    lines = make_download_rows(
        "met8.dat", [make_logger_line("8,2020,1,100"), make_logger_line("8,2021,1,100")]
    )
    input_dir = write_tables(
        tmp_path / "data", hourly_filtered=existing_rows, logger_lines=lines
    )
    no_marker_session = spark.newSession()
    no_marker_session.conf.set(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    for year in (2020, 2021):
        refreshed_df = archive.refresh_year(
            no_marker_session, input_dir, str(tmp_path / "out"), [year]
        )
    assert not list(tmp_path.rglob("_SUCCESS"))
    assert collect_sorted(refreshed_df, "year", "sta") == [(2020, 8), (2021, 8)]


def test_upsert_keeps_unmatched_rows_and_is_idempotent(spark, tmp_path):
    existing_rows = [make_raw_row(7, 2021, 1, 100, airt=1)] * 2 + [
        make_raw_row(7, 2021, 1, 200, airt=2)
    ]
    lines = [
        make_logger_line("7,2021,1,200", airt="NAN"),
        make_logger_line("7,2021,1,300", airt=3),
    ]
    input_dir = write_tables(
        tmp_path / "data",
        hourly_raw=existing_rows,
        logger_lines=make_download_rows("a", lines),
    )
    merged_df = archive.hourly_upsert(spark, input_dir, str(tmp_path / "out"))
    assert collect_sorted(merged_df, "time", "airt", "action") == [
        (100, 1, "kept"),
        (200, -999, "replaced"),
        (300, 3, "inserted"),
    ]
    rerun_df = archive.hourly_upsert(spark, input_dir, str(tmp_path / "out"))
    assert collect_sorted(rerun_df.drop("action")) == collect_sorted(
        merged_df.drop("action")
    )


def test_minute_rain_merge_is_insert_only_and_idempotent(spark, tmp_path):
    existing_rows = [
        (7, 2021, 1, 1, 0.5),
        (7, 2021, 1, 1, 0.5),
        (None, 2021, 1, 2, 0.5),
    ]
    lines = make_download_rows(
        "a", ["7,2021,1,1,9", "7,2021,1,2,9"], EARLIER_DOWNLOAD_TIME
    )
    lines += make_download_rows(
        "a", ["7,2021,1,2,1", "7,2021,1,2,2", "7,2021,1,3,junk"]
    )
    input_dir = write_tables(
        tmp_path / "data", rain_raw=existing_rows, logger_lines=lines
    )
    for _ in range(2):
        merged_df = archive.minute_rain_merge(spark, input_dir, str(tmp_path / "out"))
        assert collect_sorted(merged_df, "sta", "time", "ppt", "is_new") == [
            (None, 2, 0.5, False),
            (7, 1, 0.5, False),
            (7, 2, 2.0, True),
        ]


def test_recalibration_applies_entry_by_effective_date(spark):
    hourly_rows = [
        make_raw_row(7, 2015, 1, 100, ppt=6),
        make_raw_row(7, 2015, 2, 2400, ppt=6),
        make_raw_row(7, 2021, 1, 100, ppt=6),
        make_raw_row(7, 2021, 2, 100, ppt=-999 / 2),
        make_raw_row(7, 2021, 366, 100, ppt=6),
    ]
    recalibration_rows = [
        (1, 7, "rain", date(2015, 1, 2), 3.0),
        (2, 7, "rain", date(2015, 1, 2), 4.0),
        (3, 7, "rain", date(2016, 1, 1), 0.0),
        (4, 7, "Rain", date(2017, 1, 1), 5.0),
        (5, 7, "solar", date(2018, 1, 1), 2.0),
        (6, 7, "rain", None, 6.0),
    ]
    result_df = calibration.recalibrate(
        make_df(spark, "hourly_raw", hourly_rows * 2),
        make_df(spark, "calibrations", [(7, None, 2.0)]),
        make_df(spark, "recalibrations", recalibration_rows),
    )
    assert collect_sorted(
        result_df, "year", "day", "ppt", "rain_recal_id", "sol", "solar_recal_id"
    ) == [
        (2015, 1, 6, None, 100, None),
        (2015, 2, 3, 2, 100, None),
        (2021, 1, 3, 2, 50, 5),
        (2021, 2, -999 / 2, 2, 50, 5),
        (2021, 366, 6, None, 100, None),
    ]


def test_sentinel_repair_reports_and_restores_calibrated_sentinels(spark, tmp_path):
    hourly_rows = [
        make_raw_row(sta, 2021, 1, 100, ppt=-999 / 0.975, sol=-888) for sta in (40, 99)
    ]
    input_dir = write_tables(tmp_path / "data", hourly_raw=hourly_rows)
    report_df = archive.sentinel_repair(spark, input_dir, str(tmp_path / "out"))
    assert collect_sorted(report_df, "sta", "variable", "sentinel") == [
        (40, "ppt", -999)
    ]
    repaired_df = spark.read.parquet(str(tmp_path / "out" / "hourly_repaired"))
    assert collect_sorted(repaired_df, "sta", "ppt", "sol") == [
        (40, -999, -888),
        (99, -999 / 0.975, -888),
    ]
