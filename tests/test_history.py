"""Tests for the version history of hourly station records, using synthetic logger lines."""

import random
from datetime import datetime

from stationqc.operators.history import build_hourly_versions, get_hourly_snapshot
from stationqc.plans import archive
from stationqc.plans import shared_sql as sql
from stationqc.schemas import FIELDS
from tests.builders import (
    make_download_rows,
    make_df,
    make_logger_line,
    collect_sorted,
    write_tables,
)
from tests.compare import run_sql

HOURLY_RECORD_KEY = "1,2021,1,100"


def day(number):
    return datetime(2021, 1, number)


def test_versions_track_revised_withdrawn_and_reinserted_records(spark):
    def make_line(airt, **overrides):
        return make_logger_line(
            HOURLY_RECORD_KEY, airt=airt, **{"rh": -999, **overrides}
        )

    downloads = [
        ("met42.dat", 1, [make_line(1)]),
        ("met42.dat", 2, ["", make_line(1, rh="junk"), make_line(9)]),
        ("stray.dat", 3, [make_line(2)]),
        ("stray.dat", 4, [""]),
        ("stray.dat", 5, [f"{HOURLY_RECORD_KEY},1"]),
        ("stray.dat", 6, [f"{HOURLY_RECORD_KEY},1", f"{HOURLY_RECORD_KEY},9"]),
        ("stray.dat", 7, [""]),
        ("met42.dat", 8, [""]),
        ("stray.dat", 8, [make_line(1)]),
    ]
    rows = [
        row
        for file_name, day_num, lines in downloads
        for row in make_download_rows(file_name, lines, day(day_num))
    ]
    divisors_df = make_df(spark, "calibrations", [(1, 2, None)])
    versions_df = build_hourly_versions(
        make_df(spark, "logger_lines", rows), divisors_df
    )
    assert collect_sorted(
        versions_df, "valid_from", "valid_to", "ended_by", "airt", "sol"
    ) == [
        (day(1), day(3), "revised", 1, 50),
        (day(3), day(4), "revised", 2, 50),
        (day(4), day(5), "revised", 1, 50),
        (day(5), day(6), "withdrawn", 9, 50),
        (day(7), None, None, 1, 50),
    ]
    assert collect_sorted(get_hourly_snapshot(versions_df, day(3)), "airt") == [(2,)]


def test_history_matches_full_rebuild_after_each_download(spark, tmp_path):
    rng = random.Random(0)

    def make_random_line():
        key = f"1,{rng.choice([2021, 2021, 21, -999])},1,{rng.choice([100, 200, 300, 400, 330])}"
        airt = rng.choice([1, 2, 3, "", "-0", 0])
        rh = rng.choice([40, 40, 40, 41])
        return make_logger_line(key, rng.choice([28, 28, 28, 5]), airt=airt, rh=rh)

    rows = []
    for file_name in ("met42.dat", "met49.dat", "~copy", "MET49.dat", "b"):
        lines = [make_random_line() for _ in range(5)]
        for day_num in sorted(rng.sample(range(1, 21), 12)):
            lines = (
                lines[2:] + [make_random_line(), make_random_line()]
                if rng.random() < 0.8
                else lines
            )
            rows += make_download_rows(file_name, lines, day(day_num))
    input_dir = write_tables(tmp_path, logger_lines=rows)

    expected, open_versions = [], {}
    for as_of in map(day, range(1, 21)):
        latest_lines_sql = sql.LATEST_LINES.replace(
            "QUALIFY", f"WHERE downloaded_at <= '{as_of}' QUALIFY"
        )
        rebuilt_rows = run_sql(
            f"FROM {sql.hourly_table(latest_lines_sql, 'true')}", input_dir
        ).to_pylist()
        snapshot = {tuple(row[name] for name in FIELDS) for row in rebuilt_rows}
        for row in open_versions.keys() - snapshot:
            is_revised = any(other[:4] == row[:4] for other in snapshot)
            expected.append(
                (
                    *row,
                    open_versions.pop(row),
                    as_of,
                    "revised" if is_revised else "withdrawn",
                )
            )
        open_versions |= dict.fromkeys(snapshot - open_versions.keys(), as_of)
    expected += [
        (*row, valid_from, None, None) for row, valid_from in open_versions.items()
    ]
    actual = collect_sorted(archive.hourly_version_history(spark, input_dir))
    assert len(actual) == len(expected) > 20 and set(actual) == set(expected)
