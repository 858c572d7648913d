"""Tests for streaming jobs, stopped after each file arrival. The logger lines are synthetic."""

import os
import re
from contextlib import contextmanager
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stationqc.plans import live, live_sql
from stationqc.sources.versioned import VersionedTable, read_versioned
from stationqc.streaming import downloads, hourly, rain, runner
from stationqc.streaming.flat_folder import sync_flat_folder
from stationqc.streaming.replay import replay_tables
from stationqc.streaming.runner import StreamStore
from tests.builders import (
    DEFAULT_DOWNLOAD_TIME,
    make_filtered_row,
    make_download_rows,
    get_file_mtimes,
    make_df,
    write_landing_file,
    make_logger_line,
    make_raw_row,
    collect_sorted,
    write_tables,
)
from tests.compare import assert_matches_sql

EARLIER = datetime(2021, 2, 1)
LATER = datetime(2021, 2, 9)


@pytest.fixture
def store(spark, tmp_path):
    return StreamStore(spark, str(tmp_path / "store"))


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


@contextmanager
def failure_writing(table_name, written=False):
    """Simulate a crash before a table is written, or just after if `written` is True."""
    original_replace = VersionedTable.replace

    def replace_or_fail(table, rows, partitions):
        should_fail = table.path.endswith(table_name)
        if written or not should_fail:
            original_replace(table, rows, partitions)
        if should_fail:
            raise OSError("connection lost")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(VersionedTable, "replace", replace_or_fail)
        with pytest.raises((StreamingQueryException, OSError), match="connection lost"):
            yield


def test_logger_files_are_ingested_exactly_once(spark, tmp_path, landing):
    def ingest():
        paths = (
            str(path) for path in (landing, tmp_path / "raw", tmp_path / "checkpoint")
        )
        result_df = downloads.ingest_new_files(spark, *paths)
        return collect_sorted(result_df, "file_name", "downloaded_at", "line_no", "X5")

    def write_logger_file(downloaded_at, text):
        file_path = landing / f"downloaded_at={downloaded_at:%Y-%m-%d}" / "met40.dat"
        file_path.parent.mkdir(parents=True)
        file_path.write_text(text)
        os.utime(file_path, (downloaded_at.timestamp(), downloaded_at.timestamp()))

    assert ingest() == []
    write_logger_file(LATER, "40,2021,1,1,.5\n\n40,2021,1,2,junk\n")
    initial_rows = [("met40.dat", LATER, 1, 0.5), ("met40.dat", LATER, 3, None)]
    assert ingest() == initial_rows
    assert ingest() == initial_rows
    write_logger_file(EARLIER, "40,2021,1,1,.5\n")
    assert ingest() == [("met40.dat", EARLIER, 1, 0.5), *initial_rows]


def test_checked_year_reflects_latest_download(spark, store, landing):
    def run_update():
        calibrations_df = make_df(spark, "calibrations", [])
        result_df = downloads.update_checked_year(
            store, str(landing), 2021, calibrations_df
        )
        return collect_sorted(result_df, "sta", "hour", "airt")

    def write_download(file_name, downloaded_at, *keys, airt):
        write_landing_file(
            landing,
            "logger_lines",
            make_download_rows(
                file_name, [make_logger_line(k, airt=airt) for k in keys], downloaded_at
            ),
        )

    write_download(
        "a.dat",
        DEFAULT_DOWNLOAD_TIME,
        "1,2021,1,100",
        "2,2021,1,100",
        "3,2021,1,100",
        airt=1,
    )
    write_download("b.dat", DEFAULT_DOWNLOAD_TIME, "2,2021,1,100", airt=2)
    assert run_update() == [(1, 0, 1), (2, 0, 1), (3, 0, 1)]
    write_download("a.dat", LATER, "1,2021,1,200", airt=3)
    for table_name, written in [("records", True), ("mentions", True)]:
        with failure_writing(table_name, written):
            run_update()
    assert run_update() == [(1, 1, 3), (2, 0, 2)]
    assert read_versioned(spark, f"{store.path}/records").count() == 2
    write_download("a.dat", EARLIER, "1,2021,1,300", airt=4)
    assert run_update() == [(1, 1, 3), (2, 0, 2)]
    write_landing_file(
        landing, "logger_lines", make_download_rows("b.dat", [""], LATER)
    )
    assert run_update() == [(1, 1, 3)]


def test_upsert_keeps_latest_record_when_downloads_arrive_out_of_order(store, landing):
    write_landing_file(
        landing,
        "logger_lines",
        make_download_rows("b", [make_logger_line("1,2021,1,100", airt="")], LATER),
    )
    downloads.update_latest_records(store, str(landing))
    older_lines = [
        make_logger_line("1,2021,1,100", airt=5),
        make_logger_line("1,9999,1,200", airt=6),
    ]
    write_landing_file(
        landing, "logger_lines", make_download_rows("a", older_lines, EARLIER)
    )
    latest_df = downloads.update_latest_records(store, str(landing))
    assert collect_sorted(latest_df, "time", "file_name", "airt") == [
        (100, "b", None),
        (200, "a", 6),
    ]


def test_daily_totals_handle_late_and_duplicate_rows_after_failure(store, landing):
    first_row = make_raw_row(1, 2021, 1, 2400, ppt=1, airt=4)
    write_landing_file(
        landing, "hourly_raw", [first_row, make_raw_row(1, 2021, 32, 100, ppt=-999)]
    )
    initial_files = hourly.update_daily_totals(store, str(landing)).inputFiles()
    write_landing_file(
        landing,
        "hourly_raw",
        [first_row, make_raw_row(1, 2021, 1, 100, ppt=2, airt=99)],
    )
    with failure_writing("days"):
        hourly.update_daily_totals(store, str(landing))
    daily_df = hourly.update_daily_totals(store, str(landing))
    assert collect_sorted(
        daily_df, "date", "hours", "precip_total_mm", "no_hrly_records", "mean_temp"
    ) == [
        (date(2021, 1, 1), 2, 3, 2, 4),
        (date(2021, 2, 1), 1, 0, 0, 10),
    ]
    assert len(set(initial_files) & set(daily_df.inputFiles())) == 1


def test_new_days_do_not_rewrite_earlier_partitions(store, landing):
    historical_rows = [
        make_raw_row(1, year, day, 100) for year in (2019, 2020) for day in range(1, 20)
    ]
    write_landing_file(landing, "hourly_raw", historical_rows)
    hourly.update_daily_totals(store, str(landing))
    initial_files = set(read_versioned(store.spark, f"{store.path}/hours").inputFiles())
    write_landing_file(
        landing, "hourly_raw", [make_raw_row(1, 2021, day, 100) for day in range(1, 20)]
    )
    with failure_writing("days", written=True):
        hourly.update_daily_totals(store, str(landing))
    assert (
        collect_sorted(hourly.update_daily_totals(store, str(landing)), "hours")
        == [(1,)] * 57
    )
    assert initial_files < set(
        read_versioned(store.spark, f"{store.path}/hours").inputFiles()
    )


def test_backlog_is_processed_in_bounded_micro_batches(store, landing, monkeypatch):
    monkeypatch.setattr(runner, "BATCH_BYTES_PER_PARTITION", 1)
    for day in range(3):
        write_landing_file(landing, "hourly_raw", [make_raw_row(1, 2021, day, 100)])
    batch_sizes = []
    stream_df = runner.read_parquet_stream(store.spark, str(landing), "day INT")
    store.process(stream_df, lambda batch_df: batch_sizes.append(batch_df.count()))
    assert batch_sizes == [1, 1, 1]


def test_flat_folder_is_rejected_by_ingest_and_supported_by_sync(spark, store, landing):
    def write_logger_file(file_name, content):
        (landing / file_name).write_bytes(content)
        os.utime(landing / file_name, (1e9, 1e9))

    def sync():
        return collect_sorted(
            sync_flat_folder(store, str(landing)), "file_name", "line_no", "X1", "X2"
        )

    landing.mkdir()
    assert sync() == []
    write_logger_file(
        "é 1%+.dat", b'\xef\xbb\xbf1,2\r\n \r\xef\xbb\xbf3,4\n\xe2,5\n6\x00,"\n\t'
    )
    write_logger_file("b.dat", b"7,7\n")
    write_logger_file("c.DAT", b"8,8\n")
    with pytest.raises(ValueError, match="stream_flat_folder"):
        downloads.ingest_new_files(
            spark, str(landing), f"{store.path}/raw", store.checkpoint_dir
        )
    malformed_file_rows = [
        (1, 1, 2),
        (3, None, 4),
        (4, None, 5),
        (5, None, None),
        (6, None, None),
    ]
    initial_rows = [
        ("b.dat", 1, 7, 7),
        *(("é 1%+.dat", *row) for row in malformed_file_rows),
    ]
    assert sync() == initial_rows
    mtimes_before = get_file_mtimes(landing.parent)
    assert sync() == initial_rows and get_file_mtimes(landing.parent) == mtimes_before

    write_logger_file("b.dat", b"9,9\n")
    write_logger_file("é 1%+.dat", b"")
    assert sync() == [("b.dat", 1, 9, 9)]
    write_logger_file("b.dat", b"0,0\n")
    with failure_writing("records", written=True):
        sync()
    write_logger_file("b.dat", b"9,9\n")
    assert sync() == [("b.dat", 1, 9, 9)]


def test_replayed_sample_files_match_latest_downloads(spark, data_dir, tmp_path):
    files = (
        pq.read_table(f"{data_dir}/logger_files.parquet")
        .sort_by("downloaded_at")
        .to_pylist()
    )
    rows = []
    for file_name, content in {
        file["file_name"]: file["content"] for file in files
    }.items():
        lines = re.split(rb"\r\n|\r|\n", content.removeprefix(b"\xef\xbb\xbf"))
        rows += make_download_rows(
            file_name, [re.sub(rb"[^ -~]", b"?", line).decode() for line in lines]
        )
    query = f"SELECT * EXCLUDE (downloaded_at) FROM ({live_sql.STREAM_INGEST})"
    assert_matches_sql(
        live.stream_flat_folder(spark, data_dir),
        f"{query} WHERE file_name LIKE '%.dat'",
        write_tables(tmp_path, logger_lines=rows),
    )


def test_fault_counts_ignore_duplicate_readings(spark, store, landing):
    stations_df = make_df(spark, "stations", [(1, 9, "a"), (2, None, "b")])
    for station_ids in [(1, 2), (1, 3)]:
        write_landing_file(
            landing,
            "hourly_raw",
            [make_raw_row(sta, 2021, 1, 100, rh=200 + sta) for sta in station_ids],
        )
        fault_counts_df = hourly.update_fault_tally(store, str(landing), stations_df)
    assert collect_sorted(fault_counts_df.drop("date")) == [
        (None, "rh", 2, 2, 202, 203),
        (9, "rh", 1, 1, 201, 201),
    ]


def test_gust_alert_is_updated_but_notifies_once_per_day(store, landing):
    noon = datetime(2021, 1, 1, 12)
    morning = datetime(2021, 1, 1, 6)
    write_landing_file(
        landing, "hourly_filtered", [make_filtered_row(1, noon, maxw=20.115)]
    )
    with failure_writing("alerts"):
        hourly.update_gust_alerts(store, str(landing))
    late_rows = [
        make_filtered_row(1, morning, maxw=30),
        make_filtered_row(2, morning, maxw=20.11),
    ]
    write_landing_file(landing, "hourly_filtered", late_rows)
    alerts_df = hourly.update_gust_alerts(store, str(landing))
    assert collect_sorted(alerts_df) == [(1, noon.date(), morning, noon, 2, 67.11)]
    assert collect_sorted(hourly.gust_outbox(store).read()) == [
        (1, noon.date(), noon, 45.0)
    ]
    assert not os.path.exists(f"{store.checkpoint_dir}/state")


def test_station_board_keeps_latest_readings_and_updates_staleness_without_new_data(
    spark, store, landing
):
    stations_df = make_df(spark, "stations", [(1, 9, "a"), (2, 9, "b")])
    latest_time = datetime(2021, 2, 4, 6)

    def update_board(now):
        return collect_sorted(
            hourly.update_station_board(store, str(landing), stations_df, now)
        )

    rows = [
        make_filtered_row(1, latest_time, airt=5),
        make_filtered_row(1, LATER, airt=6),
    ]
    write_landing_file(
        landing, "hourly_filtered", [*rows, make_filtered_row(3, latest_time)]
    )
    update_board(DEFAULT_DOWNLOAD_TIME)
    write_landing_file(
        landing, "hourly_filtered", [make_filtered_row(1, EARLIER, airt=7, bat=12)]
    )
    assert update_board(DEFAULT_DOWNLOAD_TIME) == [
        (1, latest_time, 5, 12, 23, "live"),
        (2, None, None, None, None, "never"),
    ]
    assert update_board(datetime(2021, 2, 5, 7))[0] == (
        1,
        latest_time,
        5,
        12,
        24,
        "silent",
    )


def test_rain_windows_span_midnight_and_use_max_value_per_minute(store, landing):
    write_landing_file(
        landing, "rain_raw", [(1, 2020, 366, 2330, 2.0), (1, 2021, 1, 15, 0.25)]
    )
    assert rain.update_heavy_rain(store, str(landing)).count() == 0
    write_landing_file(landing, "rain_raw", [(1, 2021, 1, 15, 0.5)])
    assert collect_sorted(rain.update_heavy_rain(store, str(landing))) == [
        (1, datetime(2020, 12, 31, 23, 30), datetime(2021, 1, 1, 0, 30), 2.5, 2)
    ]


def test_rain_minutes_join_hourly_records_in_either_arrival_order(store, landing):
    def run_update():
        result_df = rain.update_rain_context(
            store, str(landing / "rain"), str(landing / "hours")
        )
        return [row[2:] for row in collect_sorted(result_df)]

    write_landing_file(landing / "rain", "rain_raw", [(1, 2021, 2, 0, 0.5)])
    write_landing_file(
        landing / "hours", "hourly_raw", [make_raw_row(1, 2021, 2, 100, airt=-999)]
    )
    assert run_update() == [(0.5, False, None, None, None)]
    write_landing_file(
        landing / "hours", "hourly_raw", [make_raw_row(1, 2021, 1, 2400, airt=0)] * 2
    )
    assert run_update() == [(0.5, True, 0, 6, True)]
    write_landing_file(landing / "rain", "rain_raw", [(1, 2021, 2, 1, 0.25)])
    assert run_update() == [(0.5, True, 0, 6, True), (0.25, True, None, 6, None)]


def test_store_keeps_initial_partition_count(spark, store):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.shuffle.partitions", "500")
    assert StreamStore(new_session, store.path).partitions == store.partitions == 8
    assert StreamStore(new_session, f"{store.path}-new").partitions == 500


def test_restarted_replay_writes_each_row_exactly_once(spark, landing):
    tables = {"numbers": spark.range(100)}
    next(replay_tables(spark, tables, str(landing), arrivals=3))
    assert list(replay_tables(spark, tables, str(landing), arrivals=3)) == [0, 1, 2]
    landing_df = spark.read.parquet(str(landing / "numbers"), recursiveFileLookup=True)
    assert collect_sorted(landing_df) == [(number,) for number in range(100)]
