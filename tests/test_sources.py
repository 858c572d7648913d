"""Tests for readers and writers, using synthetic logger files."""

import os
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from stationqc.config import CALIBRATION_DIVISORS, VALID_RANGES
from stationqc.plans.archive import write_default_lookups
from stationqc.plans.downloads import archive_downloads
from stationqc.sources import logger_files, products, versioned
from stationqc.sources.folders import HadoopDirectory
from stationqc.sources.journal import CommitLog
from stationqc.sources.scratch import materialize, release_materialized
from stationqc.sources.tables import read_ranges, read_table
from stationqc.sources.versioned import VersionedTable, read_versioned
from tests.builders import (
    make_filtered_row,
    read_csv_lines,
    make_download_rows,
    get_file_mtimes,
    make_df,
    make_logger_line,
    collect_sorted,
)


@pytest.fixture
def small_splits(spark):
    settings = {
        "spark.sql.files.maxPartitionBytes": "2000",
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def with_failing_column(df, column):
    """Return `df` with `column` replaced by an expression that raises when a task evaluates it."""
    return df.repartition(2).withColumn(
        column, F.coalesce(F.raise_error("disk on fire"), column)
    )


def test_lines_are_numbered_in_file_order_across_splits(spark, tmp_path, small_splits):
    lines = [f"40,2021,{day},100,5" if day % 7 else "" for day in range(1500, 0, -1)]
    (tmp_path / "met40 100%+.dat").write_text("\r\n".join(lines) + "\r\n")
    lines_df = logger_files.read_logger_lines(spark, str(tmp_path))
    expected = [
        ("met40 100%+.dat", line_no, line)
        for line_no, line in enumerate(lines, start=1)
    ]
    assert collect_sorted(lines_df, "file_name", "line_no", "line") == expected


def test_bundle_round_trip_preserves_downloads(spark, tmp_path, small_splits):
    rows = make_download_rows(
        "met50.dat", [f'{n}, "noise" þ ' for n in range(900, 0, -1)]
    )
    rows += make_download_rows(
        "met50.dat", ["", "x"], datetime(2021, 3, 14, 2, 30, 0, 250)
    )
    for name in ["MET50.dat", "año\t1/2*.dat", "_007", "", "метеостанция" * 8]:
        rows += make_download_rows(name, ["\ufeff1,2021,1,100,5", "\ta\tb"])
    bundle_dir = str(tmp_path / "bundle")
    logger_files.write_bundle(
        make_df(spark, "logger_lines", rows).repartition(5), bundle_dir
    )
    assert [path.parent.name for path in get_file_mtimes(tmp_path)] == ["bundle"] * 5
    assert collect_sorted(logger_files.read_bundle(spark, bundle_dir)) == sorted(rows)


def test_newest_only_reads_latest_download_of_each_file(spark, tmp_path):
    files = {
        "downloaded_at=2021-02-04/met40.dat": make_logger_line("40,2021,1,100", airt=1),
        "downloaded_at=2021-02-04/met42.dat": make_logger_line(
            "42,2021,1,100", width=27
        ),
        "downloaded_at=2021-02-05T06%3A00/met40.dat": "40,2021,1,101,.254\n40,2021,1,100,2,3",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    assert logger_files.read_logger_files(spark, str(tmp_path)).count() == 4
    latest_df = logger_files.read_logger_files(spark, str(tmp_path), newest_only=True)
    assert collect_sorted(latest_df, "airt", "bat") == [
        (0.254, None),
        (2, None),
        (10, 12.5),
    ]

    (tmp_path / "downloaded_at=2021-02-05T06%3A00/met42.dat").touch()
    latest_df = logger_files.read_logger_files(spark, str(tmp_path), newest_only=True)
    assert collect_sorted(latest_df, "sta") == [(40,), (40,)]


def test_archive_downloads_is_idempotent(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    data_dir = str(tmp_path / "data")
    landing_dir.mkdir()
    (landing_dir / "met40.dat").write_text("a\nb\n")
    os.utime(landing_dir / "met40.dat", (1e9, 1e9))
    assert collect_sorted(
        archive_downloads(spark, data_dir, str(landing_dir)), "line_count"
    ) == [(2,)]
    assert archive_downloads(spark, data_dir, str(landing_dir)).count() == 0
    (landing_dir / "met40.dat").write_text("a\nb\nc\n")
    assert collect_sorted(
        archive_downloads(spark, data_dir, str(landing_dir)), "line_count"
    ) == [(3,)]
    assert read_table(spark, data_dir, "logger_lines").count() == 5


def test_products_use_expected_csv_format_and_round_trip_exactly(spark, tmp_path):
    row = make_filtered_row(49, datetime(2021, 3, 14, 2), airt=0.1 + 0.2, maxair=1e-7)
    df = make_df(spark, "hourly_filtered", [row])
    products.write_product(df, str(tmp_path), products.FILTERED, 2021)
    header, line = read_csv_lines(tmp_path / "hourly_filtered" / "data_year=2021")
    assert header.startswith("sta,dt,date,year,month,")
    assert line.startswith(
        "49,2021-03-14T02:00:00Z,2021-03-14,2021,3,"
    ) and line.endswith(",NA")
    round_trip_df = products.read_product(spark, str(tmp_path), products.FILTERED, 2021)
    assert round_trip_df.dtypes == df.dtypes and collect_sorted(
        round_trip_df
    ) == collect_sorted(df)


def test_write_product_overwrites_single_year_partition_only_on_success(
    spark, tmp_path
):
    def write_year(year, df):
        products.write_product(df, str(tmp_path), products.RAIN, year)

    def read_year(year):
        return collect_sorted(
            products.read_product(spark, str(tmp_path), products.RAIN, year)
        )

    prior_year_row = (1, 2020, 1, 1, 0.5)
    original_row = (1, 2021, 1, 1, 0.5)
    replacement_row = (None, 2021, None, None, None)
    write_year(2020, make_df(spark, "rain_raw", [prior_year_row]))
    write_year(2021, make_df(spark, "rain_raw", [original_row]))
    with pytest.raises(Exception, match="disk on fire"):
        write_year(
            2021,
            with_failing_column(make_df(spark, "rain_raw", [replacement_row]), "ppt"),
        )
    assert read_year(2021) == [original_row]
    write_year(2021, make_df(spark, "rain_raw", [replacement_row]))
    assert read_year(2021) == [replacement_row]
    write_year(2021, make_df(spark, "rain_raw", []))
    assert (read_year(2020), read_year(2021)) == ([prior_year_row], [])


def test_write_table_overwrites_only_on_success(spark, tmp_path):
    df = products.write_table(spark.range(2), str(tmp_path), "numbers")
    with pytest.raises(Exception, match="disk on fire"):
        products.write_table(
            with_failing_column(spark.range(9), "id"), str(tmp_path), "numbers"
        )
    doubled_df = df.withColumn("id", F.col("id") * 2)
    assert collect_sorted(
        products.write_table(doubled_df, str(tmp_path), "numbers")
    ) == [(0,), (2,)]
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/_superseded/numbers-*")) == [
        (0,),
        (1,),
    ]


def test_prunes_superseded_versions_written_by_current_run(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id BIGINT", F.col("id") % 2)
    table.append(spark.range(2))
    for number in range(2, 12, 2):
        table.replace(spark.range(number, number + 1), {"0"})
    assert (
        collect_sorted(table.read()) == [(1,), (10,)]
        and len(get_file_mtimes(tmp_path)) == 3
    )


def test_commit_log_finds_latest_entry_at_any_length(spark, tmp_path):
    for number in range(20):
        CommitLog(spark, str(tmp_path)).add({"number": number})
        assert CommitLog(spark, str(tmp_path)).latest() == {"number": number}


def test_versioned_table_commits_atomically(spark, tmp_path):
    schema = "key INT, year INT, value INT"
    table = VersionedTable(spark, str(tmp_path), schema, F.col("year"))
    assert not table.exists() and table.read().count() == 0
    initial_rows = [(1, 2020, 10), (2, 2021, 20), (3, None, 30)]
    table.append(make_df(spark, schema, initial_rows))

    with pytest.raises(Exception, match="disk on fire"):
        table.replace(with_failing_column(table.read({"2021"}), "value"), {"2021"})
    assert collect_sorted(read_versioned(spark, str(tmp_path))) == initial_rows

    unaffected_files = table.read({"2020"}).inputFiles()
    table.upsert(make_df(spark, schema, [(2, 2021, 21), (4, 2021, 40)]), ["key"])
    assert collect_sorted(table.read()) == [
        (1, 2020, 10),
        (2, 2021, 21),
        (3, None, 30),
        (4, 2021, 40),
    ]
    assert table.read({"2020"}).inputFiles() == unaffected_files
    assert [path.rsplit("/", 1)[1] for path in table.superseded_folders()] == [
        "part=2021"
    ]


def test_repeated_appends_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_FOLDERS", 2)
    table = VersionedTable(spark, str(tmp_path), "key INT", F.lit(0))
    for key, expected_file_count in enumerate([1, 2, 1]):
        table.append(make_df(spark, "key INT", [(key,)]))
        assert len(table.read().inputFiles()) == expected_file_count
    assert collect_sorted(table.read()) == [(0,), (1,), (2,)]


def test_default_lookups_must_be_written_explicitly(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="write_default_lookups"):
        read_table(spark, str(tmp_path), "calibrations")
    for written in (True, False):
        assert (
            collect_sorted(write_default_lookups(spark, str(tmp_path)), "written")
            == [(written,)] * 3
        )
    assert read_ranges(spark, str(tmp_path)) == VALID_RANGES
    assert collect_sorted(read_table(spark, str(tmp_path), "calibrations")) == list(
        CALIBRATION_DIVISORS
    )
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_table(spark, str(tmp_path), "hourly_raw")


def test_default_ranges_match_lookup_tables(spark, data_dir):
    assert read_ranges(spark, data_dir) == VALID_RANGES


def test_materialize_writes_to_shared_checkpoint_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: str(tmp_path))
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or str(tmp_path)
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_cleanup_deletes_only_directories_created_by_current_run(spark, tmp_path):
    materialized_df = materialize(spark.range(3))
    materialized_dir = Path(urlparse(materialized_df.inputFiles()[0]).path).parent
    release_materialized(materialized_df, spark.range(3))
    (tmp_path / "other").mkdir()
    HadoopDirectory(spark, str(tmp_path)).discard("other")
    assert not materialized_dir.exists() and (tmp_path / "other").exists()
