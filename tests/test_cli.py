from datetime import date
from pathlib import Path

import pytest

from stationqc import cli
from tests.builders import collect_sorted


def test_cli_options_match_job_parameters():
    command = (
        "daily_run --data-dir in --report-date 2021-03-01 --stations 49 50 --resume"
    )
    args = cli.build_parser().parse_args(command.split())
    assert args.report_date == date(2021, 3, 1)
    assert (args.stations, args.resume, args.year) == ([49, 50], True, 2021)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.get_weather_jobs()) <= set(capsys.readouterr().out.split())


def test_main_runs_job_and_saves_result(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    output_path = str(tmp_path / "alerts")
    cli.main(
        [
            "gust_alerts",
            "--data-dir",
            data_dir,
            "--stations",
            "49",
            "--save",
            output_path,
        ]
    )
    assert collect_sorted(spark.read.parquet(output_path), "sta", "date") == [
        (49, date(2021, 2, 4))
    ]


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in cli.get_weather_jobs() if f"`{name}`" not in readme] == []
