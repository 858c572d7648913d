"""Features for classifying faulty air temperature readings, with labels from the review notes.

A faulty mean temperature is inconsistent with other data for the same hour: the hourly minimum and
maximum, the temperature implied by the two humidity readings, the logger panel temperature and the
peer stations. A stuck probe also reports repeated values. Faults last for hours, so each feature is
also averaged over a centred rolling window.
"""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationqc.functions.literals import create_literal_df
from stationqc.functions.numbers import clamp
from stationqc.operators.peers import get_site_readings, with_peer_median
from stationqc.operators.review import expand_notes_to_hours
from stationqc.operators.selection import filter_not_null
from stationqc.operators.sensors import to_hourly_series, hourly_block_window
from stationqc.operators.series import assign_overlapping_blocks

BASE_FEATURES = (
    "off_midrange",
    "past_extremes",
    "off_humidity",
    "off_panel",
    "off_peers",
    "repeats",
)
FEATURES = (*BASE_FEATURES, *(f"{name}_around" for name in BASE_FEATURES))

_WINDOW_RADIUS_HOURS = 3


def build_fault_examples(
    filtered: DataFrame, stations: DataFrame, notes: DataFrame
) -> DataFrame:
    """Return `FEATURES` for each timestamped air temperature, labelled `marked` if a note flags it."""
    labels = expand_notes_to_hours(filtered, notes, ["airt"]).select(
        "sta", "dt", F.lit(True).alias("marked")
    )
    examples = _build_features(filtered, stations).join(labels, ["sta", "dt"], "left")
    return examples.fillna(False, ["marked"])


def evaluate_ranking(scored: DataFrame) -> DataFrame:
    """Return one row with the `readings` count, the `marked` count and the ROC AUC of `score`.

    The AUC is the probability that a marked reading scores higher than an unmarked one. It is null
    unless both classes are present.
    """
    total_count, positive_count = scored.agg(F.count("*"), F.count_if("marked")).first()
    auc = None
    if 0 < positive_count < total_count:
        labelled = scored.select("score", F.col("marked").cast("double").alias("label"))
        auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(labelled)
    schema = "readings BIGINT, marked BIGINT, area_under_roc DOUBLE"
    return create_literal_df(
        scored.sparkSession, [(total_count, positive_count, auc)], schema
    )


def _build_features(filtered: DataFrame, stations: DataFrame) -> DataFrame:
    peers = with_peer_median(
        get_site_readings(filtered, stations, "airt"), "airt", min_peers=1
    )
    hourly = to_hourly_series(
        filter_not_null(filtered, "airt"),
        ["airt", "maxair", "minair", "rh", "vp", "pan"],
    ).join(peers.select("sta", "dt", "peer_median"), ["sta", "dt"], "left")

    airt = F.col("airt")
    max_temp = F.col("maxair")
    min_temp = F.col("minair")
    residuals = {
        "off_midrange": airt - (max_temp + min_temp) / 2,
        "past_extremes": F.greatest(airt - max_temp, min_temp - airt, F.lit(0.0)),
        "off_humidity": airt - _temperature_from_humidity(F.col("vp"), F.col("rh")),
        "off_panel": airt - F.col("pan"),
        "off_peers": airt - F.col("peer_median"),
    }
    # Cap and log-transform so that an outlier from another sensor cannot dominate the prediction.
    log_residuals = [
        F.log1p(clamp(F.abs(residual), 0, 20)).alias(name)
        for name, residual in residuals.items()
    ]
    features = hourly.select("sta", "dt", "hour_no", "airt", *log_residuals)

    block_window = hourly_block_window()
    rolling_window = block_window.rangeBetween(
        -_WINDOW_RADIUS_HOURS, _WINDOW_RADIUS_HOURS
    )
    is_consecutive = F.lag("hour_no").over(block_window) == F.col("hour_no") - 1
    is_repeat = is_consecutive & (F.lag(airt).over(block_window) == airt)
    return (
        assign_overlapping_blocks(
            features,
            "hour_no",
            back=_WINDOW_RADIUS_HOURS + 1,
            ahead=_WINDOW_RADIUS_HOURS,
        )
        .withColumn("repeats", F.when(is_repeat, 1.0).otherwise(0.0))
        .withColumns(
            {
                f"{name}_around": F.avg(name).over(rolling_window)
                for name in BASE_FEATURES
            }
        )
        .filter("_own")
        .select("sta", "dt", *FEATURES)
        .fillna(0.0, list(FEATURES))
    )


def _temperature_from_humidity(
    vapour_pressure_mbar: Column, relative_humidity_pct: Column
) -> Column:
    """Derive temperature by inverting Tetens' formula for saturation vapour pressure."""
    log_ratio = F.log(
        F.try_divide(100 * vapour_pressure_mbar, relative_humidity_pct) / 6.108
    )
    return F.try_divide(237.3 * log_ratio, 17.27 - log_ratio)
