"""Tests that approximate and sampled results stay within their stated error bounds."""

import math

import pytest

from stationqc.operators import sketches
from stationqc.operators.review import sample_out_of_range_cells
from stationqc.plans import profiles
from stationqc.plans import shared_sql as sql
from tests.builders import make_download_rows, make_df, make_raw_row, collect_sorted
from tests.compare import run_sql


def quantile_bounds(sorted_values, probability, rank_error):
    """Return the quantile's lower and upper bounds, given a relative rank error of `rank_error`."""
    n = len(sorted_values)
    ranks = (
        math.floor((probability - rank_error) * n),
        math.ceil((probability + rank_error) * n) + 1,
    )
    return [sorted_values[min(max(rank, 1), n) - 1] for rank in ranks]


def query_grouped_values(query, data_dir):
    rows = [tuple(row.values()) for row in run_sql(query, data_dir).to_pylist()]
    return {row[:-1]: sorted(row[-1]) for row in rows}


def test_station_quantiles_are_within_rank_error(spark, data_dir):
    cells_sql = sql.cells("hourly_filtered", "sta")
    values_by_group = query_grouped_values(
        f"SELECT sta, variable, list(value) FROM {cells_sql} WHERE value IS NOT NULL GROUP BY ALL",
        data_dir,
    )
    estimates = profiles.approx_station_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(values_by_group)
    for row in estimates:
        values = values_by_group[row.sta, row.variable]
        assert row.readings == len(values)
        for name, probability in sketches.STATION_QUANTILES.items():
            low, high = quantile_bounds(values, probability, 0.002)
            assert low <= row[name] <= high


def test_gust_percentiles_are_within_half_a_bin(spark, data_dir, tmp_path):
    values_by_group = query_grouped_values(
        """SELECT site_id, year(date), list(maxw) FROM hourly_filtered JOIN stations USING (sta)
        WHERE site_id IS NOT NULL AND date IS NOT NULL AND maxw IS NOT NULL
        GROUP BY year(date), ROLLUP (site_id)""",
        data_dir,
    )
    estimates_df = profiles.approx_gust_rollup(spark, data_dir, str(tmp_path))
    assert not any("hourly_filtered" in file for file in estimates_df.inputFiles())
    assert estimates_df.count() == len(values_by_group)
    for row in estimates_df.collect():
        values = values_by_group[row.site_id, row.year]
        assert (row.readings, row.max_gust) == (len(values), values[-1])
        assert row.p50 <= row.p90 <= row.p99 <= row.max_gust
        for name, probability in sketches.GUST_QUANTILES.items():
            low, high = quantile_bounds(values, probability, 0)
            assert low - 0.0501 <= row[name] <= high + 0.0501


def test_distinct_line_estimate_counts_blank_and_cross_file_duplicates_once(spark):
    rows = make_download_rows("small", ["", " ", "", "7"])
    rows += make_download_rows("large", [str(n % 20_000) for n in range(30_000)])
    estimates_df = sketches.estimate_distinct_lines(
        make_df(spark, "logger_lines", rows)
    )
    assert collect_sorted(estimates_df) == [
        (None, 30_004, pytest.approx(20_002, rel=0.03)),
        ("large", 30_000, pytest.approx(20_000, rel=0.03)),
        ("small", 4, 3),
    ]
    empty_df = make_df(spark, "logger_lines", [])
    assert collect_sorted(sketches.estimate_distinct_lines(empty_df)) == [(None, 0, 0)]


def test_review_sample_is_deterministic_and_uniform(spark):
    rows = [
        make_raw_row(sta, 2021, day, 100, rh=200)
        for sta in range(200)
        for day in range(1, 21)
    ]
    rows += [make_raw_row(999, 2021, 1, 100, airt=99, rh=-999)] * 3
    df = make_df(spark, "hourly_raw", rows)
    sample = collect_sorted(
        sample_out_of_range_cells(df, size=5, seed=1), "sta", "day", "stratum_size"
    )
    *large_strata, small_stratum = sample
    assert small_stratum == (999, 1, 1)
    assert len(set(large_strata)) == 200 * 5
    samples_per_day = [
        sum(row[1] == day for row in large_strata) for day in range(1, 21)
    ]
    assert 25 < min(samples_per_day) and max(samples_per_day) < 75

    repartitioned_sample_df = sample_out_of_range_cells(
        df.repartition(7), size=5, seed=1
    )
    assert (
        collect_sorted(repartitioned_sample_df, "sta", "day", "stratum_size") == sample
    )
    assert (
        collect_sorted(
            sample_out_of_range_cells(df, size=5, seed=2), "sta", "day", "stratum_size"
        )
        != sample
    )
