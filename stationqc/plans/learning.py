"""Jobs that train, save and apply a model."""

import logging
from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationqc.config import REPORT_DATE, REPORT_DAYS
from stationqc.functions.clock import timestamp_ntz_literal
from stationqc.models import faults, windy_days
from stationqc.models.day_types import DayTypes, build_day_profiles
from stationqc.models.logistic import LogisticModel
from stationqc.operators.selection import trailing_days
from stationqc.sources.products import write_table
from stationqc.sources.scratch import materialize, resolve_output_root
from stationqc.sources.tables import read_table

log = logging.getLogger(__name__)


def fault_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    report_date: date = REPORT_DATE,
    days: int = 14,
) -> DataFrame:
    """Score recent air temperatures by fault probability, using review notes as training labels.

    Readings from `days` before the report date onward are scored, and only earlier ones are used
    for training. Saves the model and its evaluation metrics on the scored readings.
    """
    root = resolve_output_root(spark, output_dir)
    examples_df = materialize(
        faults.build_fault_examples(
            read_table(spark, data_dir, "hourly_filtered"),
            read_table(spark, data_dir, "stations"),
            read_table(spark, data_dir, "review_notes"),
        )
    )
    is_recent = F.col("dt") >= timestamp_ntz_literal(
        datetime.combine(report_date - timedelta(days), time.min)
    )
    model = _train_and_save_model(
        examples_df.filter(~is_recent), faults.FEATURES, "marked", root, "fault_model"
    )
    score = model.probability().alias("score")
    scored_df = examples_df.filter(is_recent).select("sta", "dt", "marked", score)
    _write_and_log_metrics(
        faults.evaluate_ranking(scored_df), root, "fault_model_quality"
    )
    return scored_df


def windy_day_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    report_date: date = REPORT_DATE,
    days: int = REPORT_DAYS,
) -> DataFrame:
    """Forecast strong gusts one day ahead, for each of the `days` before the report date.

    The model is trained on earlier days. Saves the model and its error, along with the error of a
    baseline that always predicts the base rate of windy days.
    """
    root = resolve_output_root(spark, output_dir)
    filtered_df = read_table(spark, data_dir, "hourly_filtered")
    examples_df = materialize(windy_days.build_windy_day_examples(filtered_df))
    train_df = examples_df.filter(F.col("date") < report_date - timedelta(days))
    model = _train_and_save_model(
        train_df, windy_days.FEATURES, "windy", root, "windy_day_model"
    )
    forecasts_df = trailing_days(examples_df, report_date, days).select(
        "sta", "date", "windy", model.probability().alias("probability")
    )
    _write_and_log_metrics(
        windy_days.evaluate_forecasts(train_df, forecasts_df),
        root,
        "windy_day_model_quality",
    )
    return forecasts_df


def weather_day_types(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_clusters: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Cluster complete station days into weather types and save the scaling and centroids."""
    root = resolve_output_root(spark, output_dir)
    profiles_df = materialize(
        build_day_profiles(read_table(spark, data_dir, "hourly_filtered"))
    )
    model = DayTypes.fit(profiles_df, num_clusters, seed)
    write_table(model.scaling_table(spark), root, "day_type_scaling")
    write_table(model.centre_table(spark), root, "day_type_centres")
    return profiles_df.withColumn("day_type", model.day_type())


def _train_and_save_model(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    root: str,
    table_name: str,
) -> LogisticModel:
    """Train, save and reload a model, so that scores match the saved version."""
    model = LogisticModel.fit(train_df, feature_cols, label_col)
    return LogisticModel.from_table(
        write_table(model.to_table(train_df.sparkSession), root, table_name)
    )


def _write_and_log_metrics(metrics_df: DataFrame, root: str, table_name: str) -> None:
    log.info(
        "%s: %s", table_name, write_table(metrics_df, root, table_name).first().asDict()
    )
