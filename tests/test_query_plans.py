"""Tests for physical plan properties that affect performance on large tables."""

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter

from stationqc.cli import get_weather_jobs
from stationqc.models.completion import impute_series
from stationqc.operators.parsing import parse_logger_records
from stationqc.operators.quality import build_filtered_table
from stationqc.operators.records import build_hourly_table
from stationqc.sources.tables import read_table
from tests.builders import make_filtered_series, make_df


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def job_plan(spark, data_dir, plan_of):
    return lambda name: plan_of(get_weather_jobs()[name](spark, data_dir))


@pytest.fixture
def shuffled_joins(spark):
    """Disable automatic broadcast joins so small test tables are shuffled like large ones."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def count_operators(plan, operator_name):
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


def test_reports_prune_columns_and_push_down_date_filters(job_plan):
    plan = job_plan("gust_alerts")
    assert "ReadSchema: struct<sta:bigint,date:date,year:int,maxw:double>" in plan
    assert (
        "GreaterThanOrEqual(date,2021-02-04)" in plan
        and "GreaterThanOrEqual(year,2021)" in plan
    )


def test_gust_threshold_is_pushed_down_to_scan(job_plan):
    assert "GreaterThanOrEqual(maxw,20.11" in job_plan("site_wind_storms")


def test_filtered_table_build_parses_once_and_shuffles_twice(spark, data_dir, plan_of):
    records_df = parse_logger_records(
        read_table(spark, data_dir, "logger_lines"), [2021]
    )
    hourly_df = build_hourly_table(
        records_df, read_table(spark, data_dir, "calibrations")
    )
    plan = plan_of(build_filtered_table(hourly_df))
    assert plan.count("explode(array(try_cast(split(") == 1
    assert (count_operators(plan, "Exchange"), count_operators(plan, "Window")) == (
        2,
        0,
    )


@pytest.mark.parametrize(
    "name", ["stage_row_counts", "counts_by_year", "counts_by_time"]
)
def test_audits_scan_logger_lines_once(job_plan, name):
    assert count_operators(job_plan(name), "Scan") == 1


@pytest.mark.parametrize(
    "name, source, scans",
    [
        ("hourly_raw_build", "logger_lines.parquet", 1),
        ("hourly_raw_build", "Scan text", 1),
        ("daily_run", "Scan text", 1),
        ("daily_run", "Scan csv", 2),
        ("sentinel_logs", "hourly_raw.parquet", 1),
        ("refresh_year", "logger_lines.parquet", 2),
        ("key_conflicts", "logger_lines.parquet", 1),
        ("keep_on_the_hour", "logger_lines.parquet", 1),
    ],
)
def test_source_scan_count_across_all_job_writes(
    job_plan, plan_of, monkeypatch, name, source, scans
):
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(plan_of(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    plans.append(job_plan(name))
    scan_matches = re.findall(
        rf"^(?:\(\d+\) |Location: .*/){source}", "".join(plans), re.MULTILINE
    )
    assert len(scan_matches) == scans and "rangepartitioning" not in "".join(plans)


@pytest.mark.usefixtures("shuffled_joins")
def test_imputation_shuffles_readings_three_times_without_normals(
    spark, plan_of, monkeypatch
):
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(plan_of(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    rows = make_filtered_series(1, datetime(2020, 1, 1), airt=[5, None, 7])
    input_dfs = make_df(spark, "hourly_filtered", rows), make_df(
        spark, "stations", [(1, 1, "file")]
    )
    plans.append(plan_of(impute_series(*input_dfs)))
    exchanges = re.findall(r"^\(\d+\) Exchange\nInput .*", "".join(plans), re.MULTILINE)
    reading_exchanges = [
        exchange for exchange in exchanges if re.search(r"\bairt#", exchange)
    ]
    assert len(reading_exchanges) == 3
    assert not any(
        re.search(r"airt_(normal|spread|source)#", exchange)
        for exchange in reading_exchanges
    )


@pytest.mark.parametrize(
    "name",
    [
        "station_gaps",
        "sensor_outages",
        "stuck_sensors",
        "spike_check",
        "gap_interpolation",
        "dry_spells",
        "rain_events",
        "rain_peak_intensity",
        "peer_check",
    ],
)
def test_time_series_jobs_never_partition_by_station_or_site_alone(job_plan, name):
    plan = job_plan(name)
    assert not re.search(r"hashpartitioning\((sta|site_id)#\d+L, \d+\)", plan)
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop|EvalPython", plan)


@pytest.mark.parametrize("name", ["station_extremes", "review_sample"])
def test_top_n_limit_is_applied_before_shuffle(job_plan, name):
    assert re.search(r"row_number\(\), \d+, Partial", job_plan(name))
