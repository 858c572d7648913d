"""End-to-end tests of the daily run, from logger files to reports, using synthetic data."""

from datetime import date

import pytest

from stationqc.plans import morning, raw_stage, reports
from stationqc.sources import products
from stationqc.sources.journal import CommitLog
from tests.builders import (
    read_csv_lines,
    make_download_rows,
    get_file_mtimes,
    make_logger_line,
    collect_sorted,
    write_tables,
)

REPORTS = {
    "wind_report",
    "wind_frequency",
    "gust_alerts",
    "station_coverage",
    "precip_report",
}
STATION_49_LINES = [
    "49,2021,1,101,.254",
    make_logger_line("49,2020,366,2400", maxw=1),
    make_logger_line("49,2021,1,100", maxw=25, ppt=0.94),
]


@pytest.fixture
def run(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "met49.dat").write_text("\n".join(STATION_49_LINES))
    (landing_dir / "met42.dat").write_text(make_logger_line("42,2021,1,100", width=27))
    data_dir = write_tables(tmp_path / "data")

    def run_pipeline(**kwargs):
        dirs = kwargs.pop("data_dir", data_dir), str(tmp_path / "out")
        return morning.daily_run(
            spark,
            *dirs,
            report_date=date(2021, 1, 2),
            landing_dir=str(landing_dir),
            **kwargs
        )

    return run_pipeline


def list_published_outputs(directory):
    return {path.name for path in directory.iterdir() if not path.name.startswith("_")}


def test_failed_stage_publishes_no_reports_and_resume_skips_completed_stages(
    run, tmp_path, monkeypatch
):
    def raise_cluster_failure(*args, **kwargs):
        raise RuntimeError("cluster lost")

    out_dir = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="cluster lost"
    ):
        patch.setattr(morning, "publish_filtered_products", raise_cluster_failure)
        run(stations=[49])
    assert (
        len(list_published_outputs(out_dir) - {"audit"}) == 5
        and not list_published_outputs(out_dir) & REPORTS
    )

    first_stage_mtimes = get_file_mtimes(out_dir)
    report_df = run(stations=[49], resume=True)
    assert first_stage_mtimes.items() <= get_file_mtimes(out_dir).items()
    assert list_published_outputs(out_dir) == {
        *products.PRODUCT_SCHEMAS,
        *REPORTS,
        "audit",
    }
    assert list_published_outputs(out_dir / "audit") == set(products.AUDIT_SCHEMAS)
    assert collect_sorted(report_df, "Station", "Date", "Precipitation_mm") == [
        (49, date(2021, 1, 1), 1.0)
    ]
    assert "IT WAS WINDY AT STATION 49!" in read_csv_lines(out_dir / "gust_alerts")[1]
    assert [
        line.count(",") for line in read_csv_lines(out_dir / products.HEADERLESS)
    ] == [25, 25]


def test_invalid_data_dir_raises_and_publishes_nothing(run, tmp_path):
    with pytest.raises(FileNotFoundError, match="dta has no"):
        run(data_dir=str(tmp_path / "dta"))
    assert not (tmp_path / "out").exists()


def test_raw_build_logs_and_stores_split_check_on_distinct_records(
    spark, tmp_path, caplog
):
    lines = [*STATION_49_LINES, make_logger_line("49,2021,1,101", airt=0.254)] * 2
    lines.insert(0, make_logger_line("\ufeff49,2021,1,200"))
    data_dir = write_tables(
        tmp_path / "data", logger_lines=make_download_rows("метеостанция" * 8, lines)
    )
    assert collect_sorted(
        raw_stage.hourly_raw_build(spark, data_dir, str(tmp_path)), "time"
    ) == [(100,)]
    assert (
        "do not add up: of 4 distinct records, 1 are rain, 2 are hourly" in caplog.text
    )
    split_check_df = products.read_audit(
        spark, str(tmp_path), products.SPLIT_CHECK, 2021
    )
    assert collect_sorted(split_check_df) == [(4, 1, 2, 1, "No")]


def test_report_window_includes_published_data_from_previous_year(run):
    run(year=2020)
    dates = collect_sorted(run(year=2021, stations=[49]), "Date")
    assert dates == [(date(2020, 12, 31),), (date(2021, 1, 1),)]


def test_resuming_completed_run_returns_counts_without_rewriting_files(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        logger_lines=make_download_rows("met49.dat", STATION_49_LINES),
    )
    out_dir = tmp_path / "out"
    counts = collect_sorted(morning.daily_run_resume(spark, data_dir, str(out_dir)))
    assert (products.NOT_COLLECTED_LOG, 49, 2) in counts and len(counts) == 6
    mtimes = get_file_mtimes(out_dir)
    assert (
        collect_sorted(morning.daily_run_resume(spark, data_dir, str(out_dir)))
        == counts
    )
    assert get_file_mtimes(out_dir) == mtimes


def test_run_without_resume_resets_completed_stages(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    calls = []
    stages = {name: lambda name=name: calls.append(name) for name in "ab"}
    morning.run_stages(commit_log, stages, resume=False)
    morning.run_stages(commit_log, stages, resume=False, stop_after="a")
    morning.run_stages(commit_log, stages, resume=True)
    assert calls == ["a", "b", "a", "b"]


def test_reports_include_only_their_default_stations(spark, data_dir, tmp_path):
    reports.wind_report(spark, data_dir, str(tmp_path))
    reports.precip_report(spark, data_dir, str(tmp_path))
    first_fields = {
        name: {line.split(",")[0] for line in read_csv_lines(tmp_path / name)}
        for name in list_published_outputs(tmp_path)
    }
    assert first_fields == {
        "wind_report": {"Station", "49", "50"},
        "precip_report": {"sta", "50"},
        "station_coverage": {"sta", "50"},
    }
