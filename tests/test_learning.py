"""Evaluate the trained models on held-out data."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stationqc.config import NETWORK_START, REPORT_TIME, VALID_RANGES
from stationqc.models import day_types
from stationqc.models.completion import MAIN_MEASURES, DECAY_HOURS, impute_series
from stationqc.models.day_types import FEATURES
from stationqc.models.windy_days import build_windy_day_examples
from stationqc.operators.series import BLOCK_SIZE
from stationqc.plans import learning
from stationqc.sources.tables import read_table
from tests.builders import (
    make_filtered_row,
    make_filtered_series,
    make_df,
    collect_sorted,
    write_tables,
)
from tests.compare import assert_matches_sql, run_sql

LABELLED_READINGS_SQL = """
SELECT sta, dt, EXISTS (
    FROM review_notes n WHERE n.sta = h.sta AND lower(trim(variable)) = 'airt'
        AND from_dt <= dt AND (to_dt IS NULL OR to_dt >= dt)) AS marked
FROM hourly_filtered h WHERE airt IS NOT NULL AND dt >= '2021-01-22'
"""
FORECAST_DAYS_SQL = """
WITH days AS (
    SELECT sta, date, round(max(maxw) * 2.23694, 2) >= 45 AS windy
    FROM hourly_filtered WHERE maxw IS NOT NULL GROUP BY ALL)
SELECT days.* FROM days JOIN days eve ON eve.sta = days.sta AND eve.date = days.date - 1
WHERE days.date BETWEEN '2021-01-29' AND '2021-02-04'
"""


def test_fault_classifier_has_high_auc_without_label_leakage(spark, data_dir, tmp_path):
    scored_df = learning.fault_classifier(spark, data_dir, str(tmp_path))
    assert_matches_sql(scored_df.drop("score"), LABELLED_READINGS_SQL, data_dir)
    scored_pdf = scored_df.toArrow().to_pandas()
    num_positives = scored_pdf["marked"].sum()
    rank_sum = scored_pdf["score"].rank()[scored_pdf["marked"]].sum()
    auc = (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(scored_pdf) - num_positives)
    )
    assert auc > 0.95 and scored_pdf["score"].between(0, 1).all()
    metrics = pd.read_parquet(tmp_path / "fault_model_quality")
    assert metrics["area_under_roc"].item() == pytest.approx(auc, abs=0.005)

    def query_rows(statement):
        return run_sql(statement, data_dir).to_pylist()

    truncated_labels_dir = write_tables(
        tmp_path / "data",
        hourly_filtered=query_rows("FROM hourly_filtered"),
        stations=query_rows("FROM stations"),
        review_notes=query_rows(
            "SELECT * REPLACE (least(to_dt, '2021-01-21 23:00:00') AS to_dt) FROM review_notes"
        ),
    )
    rescored_df = learning.fault_classifier(spark, truncated_labels_dir)
    assert rescored_df.where("marked").count() == 0
    assert collect_sorted(rescored_df.drop("marked")) == collect_sorted(
        scored_df.drop("marked")
    )


def test_forecast_outperforms_constant_baseline(spark, large_data_dir, tmp_path):
    forecasts_df = learning.windy_day_forecast(spark, large_data_dir, str(tmp_path))
    assert_matches_sql(
        forecasts_df.drop("probability"), FORECAST_DAYS_SQL, large_data_dir
    )
    forecasts_pdf = forecasts_df.toArrow().to_pandas()
    metrics = pd.read_parquet(tmp_path / "windy_day_model_quality").iloc[0]
    assert metrics.model_error == pytest.approx(
        ((forecasts_pdf["probability"] - forecasts_pdf["windy"]) ** 2).mean()
    )
    assert metrics.model_error < 0.85 * metrics.constant_error


def test_forecast_features_exclude_target_day(spark):
    def build_features_and_labels(last_day_value):
        values = [5.0] * 48 + [last_day_value] * 24
        rows = make_filtered_series(1, datetime(2021, 1, 1), maxw=values, bar=values)
        examples_df = build_windy_day_examples(make_df(spark, "hourly_filtered", rows))
        return collect_sorted(examples_df.drop("windy")), collect_sorted(
            examples_df, "date", "windy"
        )

    (calm_features, _), (stormy_features, labels) = build_features_and_labels(
        5.0
    ), build_features_and_labels(30.0)
    assert calm_features == stormy_features
    assert labels == [(date(2021, 1, 2), False), (date(2021, 1, 3), True)]


def test_models_return_defaults_without_usable_training_data(spark, tmp_path):
    constant_series = {name: [5.0] * 48 for name in ("airt", "maxw", "rh", "ms", "sol")}
    rows = make_filtered_series(1, datetime(2021, 2, 1), **constant_series)
    input_dir = write_tables(
        tmp_path, hourly_filtered=rows, stations=[], review_notes=[]
    )
    assert (
        collect_sorted(learning.fault_classifier(spark, input_dir), "score")
        == [(0.5,)] * 48
    )
    assert collect_sorted(
        learning.windy_day_forecast(spark, input_dir), "probability"
    ) == [(0.5,)]
    assert (
        collect_sorted(learning.weather_day_types(spark, input_dir), "day_type")
        == [(0,)] * 2
    )


def test_day_type_clusters_are_compact_and_match_saved_model(spark, data_dir, tmp_path):
    days_pdf = (
        learning.weather_day_types(spark, data_dir, str(tmp_path)).toArrow().to_pandas()
    )
    features = days_pdf[list(FEATURES)]
    scaled_features = (features - features.mean()) / features.std(ddof=0)

    def compute_squared_distances(centroids):
        return ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
            axis=2
        )

    squared_distances = compute_squared_distances(
        scaled_features.groupby(days_pdf["day_type"]).mean()
    )
    assert sorted(days_pdf["day_type"].unique()) == list(range(6))
    assert (squared_distances.argmin(axis=1) == days_pdf["day_type"]).mean() >= 0.97
    assert (
        squared_distances[days_pdf.index, days_pdf["day_type"]].sum()
        <= 0.5 * scaled_features.size
    )

    scaling = pd.read_parquet(tmp_path / "day_type_scaling").set_index("feature")
    assert scaling["mean"].to_dict() == pytest.approx(features.mean().to_dict())
    centroids = (
        pd.read_parquet(tmp_path / "day_type_centres")
        .set_index("day_type")
        .sort_index()
    )
    assert (
        compute_squared_distances(centroids).argmin(axis=1) == days_pdf["day_type"]
    ).all()


def test_imputation_outperforms_baselines_on_held_out_readings(spark, data_dir):
    hourly_df = read_table(spark, data_dir, "hourly_filtered")
    hourly_df = hourly_df.where(f"dt >= '{NETWORK_START}' AND dt < '{REPORT_TIME}'")
    is_held_out_day, is_held_out_hour = (
        F.pmod(F.hash("sta", column), F.lit(12)) == 0 for column in ("date", "dt")
    )
    observed_df = hourly_df.where(~is_held_out_day & ~is_held_out_hour)
    imputed_df = impute_series(observed_df, read_table(spark, data_dir, "stations"))
    ground_truth_pdf, observed_pdf, imputed_pdf = (
        df.toArrow().to_pandas().set_index(["sta", "dt"]).sort_index()
        for df in (hourly_df, observed_df, imputed_df)
    )

    time_ranges = observed_pdf.reset_index().groupby("sta")["dt"].agg(["min", "max"])
    assert list(imputed_pdf.index) == [
        (sta, dt)
        for sta, *bounds in time_ranges.itertuples()
        for dt in pd.date_range(*bounds, freq="h")
    ]

    hour = imputed_pdf.index.get_level_values("dt").hour
    for measure in MAIN_MEASURES:
        imputed, observed = imputed_pdf[measure], observed_pdf[measure].reindex(
            imputed_pdf.index
        )
        assert imputed.between(*VALID_RANGES[measure]).all()
        assert (
            (imputed_pdf[f"{measure}_source"] == "observed") == observed.notna()
        ).all()
        assert (imputed == observed)[observed.notna()].all()

        held_out = (
            ground_truth_pdf[measure]
            .reindex(imputed_pdf.index)[observed.isna()]
            .dropna()
        )
        interpolated = observed.groupby("sta").transform(
            lambda group: group.interpolate()
        )
        hourly_mean = observed.groupby(["sta", hour]).transform("mean")
        residuals = (
            estimate - held_out for estimate in (imputed, interpolated, hourly_mean)
        )
        mae, *baseline_maes = (
            np.abs(
                (residual + 180) % 360 - 180 if measure == "dir" else residual
            ).mean()
            for residual in residuals
        )
        # Soil moisture is so smooth that the model can at best match linear interpolation.
        assert mae < min(baseline_maes) * (
            1.1 if measure in ("sm10", "sm30") else 1
        ), measure

    inserted_pdf = imputed_pdf[~imputed_pdf.index.isin(observed_pdf.index)]
    assert inserted_pdf.eval("minair <= airt <= maxair and vms <= ms <= maxw").all()


def test_imputation_fills_long_gaps_smoothly_and_adds_no_rows_for_outlier_timestamps(
    spark,
):
    start, gap = datetime(2020, 1, 1), [None] * 400
    rows = make_filtered_series(
        1,
        start,
        bar=[830] * 900 + [860, *gap, 860],
        dir=[350, 10] * 450 + [350, *gap, 10],
        airt=[5] * 900 + [5, *gap, None],
        maxair=[6] * 900 + [6, *gap, -20],
    )
    rows = [row for row in rows if row["bar"]]
    rows += [
        make_filtered_row(1, datetime(year, 1, 1), bar=700) for year in (1900, 2999)
    ]
    imputed_df = impute_series(
        make_df(spark, "hourly_filtered", rows), make_df(spark, "stations", [])
    )
    imputed_pdf = imputed_df.toArrow().sort_by("dt").drop_columns("dt").to_pandas()
    assert len(imputed_pdf) == 1302 + 2
    assert imputed_pdf["bar"].iloc[[0, -1]].tolist() == [700, 700]
    assert (
        imputed_pdf["airt"].iloc[[0, -1]].isna().all()
        and imputed_pdf["airt"].iloc[-2] == -20
    )

    gap_pdf = imputed_pdf[901:1303]
    assert gap_pdf["bar"].diff().abs().max() < 0.2 and gap_pdf["bar"].min() < 852
    assert ((gap_pdf["dir"] >= 350) | (gap_pdf["dir"] <= 10)).all()


def test_gaps_at_and_across_block_boundaries_are_imputed_from_nearest_readings(spark):
    start = datetime(1970, 1, 1) + timedelta(hours=425 * BLOCK_SIZE)
    block_size = BLOCK_SIZE
    bar = np.random.default_rng(3).normal(840, 9, 5 * block_size)
    for gap_start, gap_end in (
        (0, 3),
        (block_size - 4, block_size),
        (2 * block_size, 2 * block_size + 2),
        (3 * block_size - 9, -999),
    ):
        bar[gap_start:gap_end] = np.nan
    rows = make_filtered_series(
        1, start, bar=[None if np.isnan(value) else value for value in bar]
    )
    del rows[3 * block_size : 4 * block_size]
    imputed_df = impute_series(
        make_df(spark, "hourly_filtered", rows), make_df(spark, "stations", [])
    )

    mean_bar, expected = np.nanmean(bar), bar.copy()
    observed_hours = np.flatnonzero(~np.isnan(bar))
    for hour in np.flatnonzero(np.isnan(bar)):
        nearest = np.concatenate(
            [
                observed_hours[observed_hours < hour][-1:],
                observed_hours[observed_hours > hour][:1],
            ]
        )
        neighbour_corr = np.exp(
            -np.abs(nearest - nearest[:, None]) / DECAY_HOURS["bar"]
        )
        target_corr = np.exp(-np.abs(nearest - hour) / DECAY_HOURS["bar"])
        expected[hour] = mean_bar + np.linalg.solve(neighbour_corr, target_corr) @ (
            bar[nearest] - mean_bar
        )
    _, values, sources = zip(*collect_sorted(imputed_df, "dt", "bar", "bar_source"))
    assert list(values) == pytest.approx(expected, abs=0.00051)
    assert list(sources) == np.where(np.isnan(bar), "history", "observed").tolist()


def test_day_types_fit_raises_on_too_few_clusters(spark, monkeypatch):
    original_kmeans = day_types.KMeans
    monkeypatch.setattr(day_types, "_ATTEMPTS", 2)
    monkeypatch.setattr(
        day_types, "KMeans", lambda k, **kwargs: original_kmeans(k=k - 1, **kwargs)
    )
    features_df = spark.range(20).select(
        *(F.sqrt("id").alias(name) for name in FEATURES)
    )
    with pytest.raises(RuntimeError, match="6 types"):
        day_types.DayTypes.fit(features_df)
