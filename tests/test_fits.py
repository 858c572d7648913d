"""Compare model fits with single-node reference implementations on small synthetic networks."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from stationqc.models import (
    clipping,
    homogenization,
    mahalanobis,
    offsets,
    peer_lines,
    shifts,
)
from stationqc.models.weibull import fit_weibull
from stationqc.operators.peers import get_site_readings
from stationqc.plans import fits
from stationqc.plans.fits_sql import PEER_REGRESSION_FILL
from stationqc.sources.scratch import materialize
from stationqc.sources.tables import read_table
from tests.builders import make_filtered_series, make_df, collect_sorted, write_tables
from tests.compare import assert_matches_sql

START = datetime(2020, 12, 1)


@pytest.fixture
def rng():
    return np.random.default_rng(7)


def nan_to_none(values):
    return [None if np.isnan(value) else float(value) for value in values]


def make_temperature_rows(series_by_station):
    return [
        row
        for sta, values in series_by_station.items()
        for row in make_filtered_series(sta, START, airt=nan_to_none(values))
    ]


def make_single_site_readings(spark, series_by_station):
    stations_df = make_df(
        spark, "stations", [(sta, 1, "file") for sta in series_by_station]
    )
    hourly_df = make_df(
        spark, "hourly_filtered", make_temperature_rows(series_by_station)
    )
    return get_site_readings(hourly_df, stations_df, "airt")


def generate_base_temperatures(rng, num_days):
    hours = np.arange(24 * num_days)
    return 8 * np.sin(hours * np.pi / 12) + np.cumsum(rng.normal(0, 0.2, len(hours)))


def reference_sigma_clip(values):
    inliers, iterations = np.array(values), 0
    while (
        is_outlier := np.abs(inliers - inliers.mean()) > 3 * inliers.std() + 1e-9
    ).any():
        inliers = inliers[~is_outlier]
        iterations = iterations + 1
    bounds = inliers.mean() - 3 * inliers.std(), inliers.mean() + 3 * inliers.std()
    return len(inliers), len(values) - len(inliers), iterations, inliers.mean(), *bounds


@pytest.mark.parametrize(
    "max_task_values", [1000, 5], ids=["within tasks", "across tasks"]
)
def test_sigma_clipping_matches_reference(spark, rng, max_task_values):
    voltages = {
        1: [*rng.normal(13, 0.3, 300).round(2), 15.5, 40.0, 1e12],
        2: [12.1] * 40 + [0.0],
        3: [12.0] * 29,
    }
    rows = [
        row
        for sta, values in voltages.items()
        for row in make_filtered_series(sta, START, bat=values)
    ]
    hourly_df = make_df(spark, "hourly_filtered", rows)
    bounds = collect_sorted(
        clipping.fit_sigma_clipped_bounds(hourly_df, max_task_values=max_task_values)
    )
    assert [row[:2] for row in bounds] == [(1, "bat"), (2, "bat")]
    assert bounds[0][4] >= 3
    for sta, _, *result in bounds:
        assert result == pytest.approx(reference_sigma_clip(voltages[sta]), abs=1e-9)


def reference_weibull_fit(speeds):
    log_speeds = np.log(speeds / speeds.max())
    low, high = 1e-3, 1e9
    for _ in range(200):
        shape = np.sqrt(low * high)
        residual = (
            np.average(log_speeds, weights=np.exp(shape * log_speeds))
            - log_speeds.mean()
            - 1 / shape
        )
        low, high = (shape, high) if residual < 0 else (low, shape)
    scale = speeds.max() * np.exp(shape * log_speeds).mean() ** (1 / shape)
    return len(speeds), shape, scale, scale * np.log(100) ** (1 / shape)


def test_weibull_fit_converges_on_typical_and_degenerate_wind_speeds(spark, rng):
    speeds = {
        1: (4 * rng.weibull(2, 500)).round(1),
        2: (rng.weibull(0.6, 300)).round(3),
        3: np.array([3.0] * 400 + [2.99]),
        4: np.array([0.01] * 400 + [50.0]),
        5: np.array([3.0] * 200 + [0.0]),
        6: np.append(np.linspace(1, 5, 99), 0.0),
    }
    rows = [
        row
        for sta, values in speeds.items()
        for row in make_filtered_series(sta, START, ms=values)
    ]
    fitted_rows = collect_sorted(fit_weibull(make_df(spark, "hourly_filtered", rows)))
    assert [row[0] for row in fitted_rows] == [1, 2, 3, 4]
    for sta, *result in fitted_rows:
        assert result == pytest.approx(
            reference_weibull_fit(speeds[sta][speeds[sta] > 0]), rel=1e-8
        )


@pytest.mark.parametrize(
    "max_task_cells", [10_000, 1], ids=["within a task", "across tasks"]
)
def test_offsets_match_least_squares_solution(spark, rng, max_task_cells):
    hour_ranges = {
        9: (0, 20),
        4: (10, 40),
        7: (30, 60),
        5: (35, 50),
        8: (70, 90),
        6: (80, 95),
    }
    base_temps = generate_base_temperatures(rng, 5)
    hours = np.arange(120)
    series = {
        sta: np.where(
            (hours >= start) & (hours < end),
            base_temps + rng.normal(sta, 1, 120),
            np.nan,
        )
        for sta, (start, end) in {**hour_ranges, 3: (100, 110)}.items()
    }
    wide_pdf = pd.DataFrame(series)
    long_pdf = (
        wide_pdf[wide_pdf.count(axis=1) > 1]
        .reset_index()
        .melt("index", var_name="sta")
        .dropna()
    )
    design_matrix = pd.get_dummies(long_pdf[["sta", "index"]].astype(str), dtype=float)
    solution = pd.Series(
        np.linalg.lstsq(design_matrix, long_pdf["value"])[0], design_matrix.columns
    )
    expected = []
    for component in ([4, 5, 7, 9], [6, 8]):
        raw_offsets = {sta: solution[f"sta_{sta}"] for sta in component}
        for sta in component:
            offset = pytest.approx(
                raw_offsets[sta] - np.mean(list(raw_offsets.values())), abs=1e-8
            )
            expected.append(
                (sta, 1, component[0], (long_pdf["sta"] == sta).sum(), offset)
            )
    offsets_df = offsets.fit_offsets(
        make_single_site_readings(spark, series), max_task_cells
    )
    assert collect_sorted(offsets_df) == sorted(expected)


def reference_change_points(series, start_index=0):
    def score_split(split):
        shift = series[split:].mean() - series[:split].mean()
        return (
            round(abs(shift) * np.sqrt(split * (len(series) - split) / len(series)), 9),
            -split,
            shift,
        )

    if len(series) >= 8:
        _, negated_split, shift = max(map(score_split, range(4, len(series) - 3)))
        if round(abs(shift), 9) >= 1:
            split = -negated_split
            yield from reference_change_points(series[:split], start_index)
            yield start_index + split, shift, split, len(series) - split
            yield from reference_change_points(series[split:], start_index + split)


def test_level_shifts_match_reference(spark, rng, tmp_path):
    base_temps = generate_base_temperatures(rng, 40)
    day = np.arange(24 * 40) // 24
    series = {sta: base_temps + rng.normal(0, 0.3, len(day)) for sta in range(1, 5)}
    series[1] += 3 * (day >= 10) - 5 * (day >= 22) + 1.5 * (day >= 33)
    series[1][24 * 9 + 11 : 24 * 11] = np.nan
    series[5] = np.where(day < 7, base_temps, np.nan)
    wide_pdf = pd.DataFrame(series)
    expected = []
    for sta in wide_pdf:
        differences = (
            wide_pdf[sta] - wide_pdf.drop(columns=sta).median(axis=1)
        ).groupby(day)
        daily_means = differences.mean()[differences.count() >= 12]
        for index, shift, days_before, days_after in reference_change_points(
            daily_means.to_numpy()
        ):
            shift_date = START.date() + timedelta(int(daily_means.index[index]))
            expected.append(
                (sta, shift_date, pytest.approx(shift), days_before, days_after)
            )
    stations = [(sta, 1, "file") for sta in series]
    input_dir = write_tables(
        tmp_path, hourly_filtered=make_temperature_rows(series), stations=stations
    )
    assert len(expected) >= 3
    assert collect_sorted(fits.level_shifts(spark, input_dir)) == expected


def test_level_shifts_break_ties_by_earliest_split(spark):
    rows = [(1, 1, date(2021, 1, day + 1), 2.0 * (4 <= day < 8)) for day in range(12)]
    daily_df = make_df(
        spark, "site_id BIGINT, sta BIGINT, date DATE, difference DOUBLE", rows
    )
    actual = collect_sorted(
        shifts.detect_level_shifts(daily_df),
        "shift_date",
        "shift_c",
        "days_after",
        "step_c",
    )
    assert actual == [(date(2021, 1, 5), 1, 8, 2), (date(2021, 1, 9), -2, 4, -2)]


def test_homogenization_adjusts_only_shifted_station(spark, rng):
    base_temps = generate_base_temperatures(rng, 60)
    day = np.arange(24 * 60) // 24
    ground_truth = {
        sta: base_temps + 2 * sta + rng.normal(0, 0.3, len(day)) for sta in (1, 2, 3)
    }
    ground_truth[4] = np.where(day >= 45, base_temps - 6, np.nan)
    observed = {
        **ground_truth,
        1: ground_truth[1] - 4 * (day < 20),
        2: ground_truth[2] + 9 * (day == 30),
    }
    readings_df = make_single_site_readings(spark, observed)

    breakpoints_df = homogenization.detect_breakpoints(readings_df)
    actual = collect_sorted(breakpoints_df, "sta", "break_date", "step_c")
    assert actual == [(1, START.date() + timedelta(20), pytest.approx(4, abs=0.3))]
    adjusted = collect_sorted(
        homogenization.with_adjustment(readings_df, breakpoints_df),
        "sta",
        "dt",
        "adjustment_c",
    )
    assert [row[2] for row in adjusted if row[0] == 1] == pytest.approx(
        4.0 * (day < 20), abs=0.3
    )
    assert {row[2] for row in adjusted if row[0] != 1} == {0}


def test_homogenization_removes_injected_breakpoints_and_is_idempotent(
    spark, rng, tmp_path
):
    base_temps = generate_base_temperatures(rng, 120)
    day = np.arange(24 * 120) // 24
    ground_truth = {
        sta: base_temps + sta + rng.normal(0, 0.3, len(day)) for sta in range(1, 7)
    }
    injected_breakpoints = [
        (1, 20, 3.0),
        (1, 70, -2.0),
        (2, 45, -4.0),
        (2, 95, 2.5),
        (3, 22, -1.8),
    ]
    observed = dict(ground_truth)
    for sta, break_day, step in injected_breakpoints:
        observed[sta] = observed[sta] - step * (day < break_day)

    def run_homogenization(series, directory):
        stations = [(sta, 1, "file") for sta in series]
        tables_dir = write_tables(
            directory, hourly_filtered=make_temperature_rows(series), stations=stations
        )
        result_pdf = (
            fits.homogenize_temperature(spark, tables_dir, tables_dir)
            .toArrow()
            .to_pandas()
        )
        breakpoints_df = spark.read.parquet(f"{tables_dir}/temperature_breaks")
        wide_pdf = result_pdf.pivot(
            index="dt", columns="sta", values="airt_homogenized"
        )
        return {sta: wide_pdf[sta].to_numpy() for sta in wide_pdf}, collect_sorted(
            breakpoints_df.drop("found_in_pass")
        )

    adjusted, breakpoints = run_homogenization(observed, tmp_path / "first")
    assert breakpoints == [
        (sta, START.date() + timedelta(break_day), pytest.approx(step, abs=0.3))
        for sta, break_day, step in injected_breakpoints
    ]
    assert (
        max(np.abs(adjusted[sta] - ground_truth[sta]).max() for sta in ground_truth)
        < 0.4
    )
    assert run_homogenization(adjusted, tmp_path / "second")[1] == []


def test_breakpoint_detection_raises_if_not_converged(spark, rng, monkeypatch):
    base_temps = generate_base_temperatures(rng, 20)
    day = np.arange(24 * 20) // 24
    readings_df = make_single_site_readings(
        spark,
        {1: base_temps + 5 * (day < 10), 2: base_temps, 3: base_temps, 4: base_temps},
    )
    monkeypatch.setattr(
        homogenization, "_corrected_sites", lambda daily_df, breakpoints_df: daily_df
    )
    with pytest.raises(RuntimeError, match="site 1 keep coming back"):
        homogenization.detect_breakpoints(readings_df)


def test_peer_estimates_are_independent_of_tile_size_and_candidate_count(
    spark, rng, tmp_path
):
    base_temps = generate_base_temperatures(rng, 50)
    series = {
        sta: base_temps + rng.normal(0, sta / 2, len(base_temps)) for sta in range(1, 8)
    }
    series |= {8: np.full_like(base_temps, 21.3), 9: -base_temps, 10: series[1].copy()}
    for values in series.values():
        values[rng.random(len(values)) < 0.4] = np.nan
    stations = [(sta, 1, "file") for sta in series]
    input_dir = write_tables(
        tmp_path, hourly_filtered=make_temperature_rows(series), stations=stations
    )
    input_dfs = [
        read_table(spark, input_dir, name) for name in ("hourly_filtered", "stations")
    ]
    regressions_df = peer_lines.fit_peer_regressions(*input_dfs, tile_stations=3)
    estimates_df = peer_lines.estimate_from_peers(
        *input_dfs, materialize(regressions_df), first_choices=1
    )
    assert_matches_sql(estimates_df, PEER_REGRESSION_FILL, input_dir)


def test_mahalanobis_outliers_match_reference(spark, rng):
    measures = mahalanobis.CORRELATED_MEASURES
    correlated = rng.standard_t(4, (400, 4)) @ rng.normal(size=(4, 4))
    constant = correlated.copy()
    collinear = correlated.copy()
    constant[:, 1], collinear[:, 2] = 0.1, correlated[:, 0] - 2 * correlated[:, 1]
    station_samples = [
        correlated,
        correlated * [1, 1000, 1, 0.01],
        correlated[:99],
        constant,
        collinear,
    ]
    rows = [
        row
        for sta, values in enumerate(station_samples)
        for row in make_filtered_series(sta, START, **dict(zip(measures, values.T)))
    ]
    centred = correlated - correlated.mean(axis=0)
    squared_distances = np.sum(
        centred @ np.linalg.inv(np.cov(correlated.T)) * centred, axis=1
    )
    expected = [
        (
            sta,
            START + timedelta(hours=int(hour)),
            pytest.approx(squared_distances[hour]),
            400,
        )
        for sta in (0, 1)
        for hour in np.flatnonzero(squared_distances > 20)
    ]
    outliers_df = mahalanobis.find_multivariate_outliers(
        make_df(spark, "hourly_filtered", rows)
    )
    assert expected and collect_sorted(outliers_df) == expected
