"""Per-station bounds from iterative sigma clipping: drop outliers and refit until none remain."""

import itertools
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationqc.functions.numbers import weighted_mean
from stationqc.operators.joins import join_lookup
from stationqc.operators.quantiles import value_counts
from stationqc.operators.reshape import unpivot_non_null
from stationqc.sources.scratch import materialize, release_materialized

_GROUP_KEYS = ["sta", "variable"]
_FIT_SCHEMA = "sta BIGINT, variable STRING, kept BIGINT, rounds INT, mean_value DOUBLE, deviation DOUBLE"

# Prevents floating-point error from clipping values when all remaining values are equal.
_TOLERANCE = 1e-9


def fit_sigma_clipped_bounds(
    filtered: DataFrame,
    variables: Sequence[str] = ("bar", "bat"),
    sigmas: float = 3.0,
    min_values: int = 30,
    max_task_values: int = 200_000,
) -> DataFrame:
    """Compute the clipped mean and bounds at `sigmas` standard deviations per station and measure.

    `rounds` is the number of iterations that dropped values. Clipping runs on value counts because
    sensor readings have low cardinality. Groups with up to `max_task_values` distinct values are
    clipped in a single task; larger groups use iterative distributed aggregation, which gives the
    same result.
    """
    if sigmas < 1:
        raise ValueError("clipping at less than one deviation can drop every value")
    counts = materialize(
        value_counts(unpivot_non_null(filtered, ["sta"], variables), _GROUP_KEYS)
    )
    group_sizes = counts.groupBy(_GROUP_KEYS).agg(
        F.count("*").alias("distinct"), F.sum("weight").alias("all")
    )
    large_groups = group_sizes.where(F.col("distinct") > max_task_values).select(
        _GROUP_KEYS
    )
    if large_groups.isEmpty():
        fits = _clip_local(counts, sigmas)
    else:
        small_group_counts = join_lookup(
            counts, large_groups, _GROUP_KEYS, "left_anti", ["value"]
        )
        large_group_counts = join_lookup(
            counts, large_groups, _GROUP_KEYS, "left_semi", ["value"]
        )
        fits = _clip_local(small_group_counts, sigmas).unionByName(
            _clip_distributed(large_group_counts, sigmas)
        )
    margin = sigmas * F.col("deviation")
    return fits.join(group_sizes.where(F.col("all") >= min_values), _GROUP_KEYS).select(
        *_GROUP_KEYS,
        "kept",
        (F.col("all") - F.col("kept")).alias("dropped"),
        "rounds",
        "mean_value",
        (F.col("mean_value") - margin).alias("lower_bound"),
        (F.col("mean_value") + margin).alias("upper_bound"),
    )


def _clip_local(counts: DataFrame, sigmas: float) -> DataFrame:
    def clip_group(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        values = group["value"].to_numpy()
        weights = group["weight"].to_numpy()
        iteration = 0
        while True:
            mean = np.average(values, weights=weights)
            stddev = np.sqrt(np.average((values - mean) ** 2, weights=weights))
            is_outlier = np.abs(values - mean) > sigmas * stddev + _TOLERANCE
            if not is_outlier.any():
                return pd.DataFrame([(*key, weights.sum(), iteration, mean, stddev)])
            values = values[~is_outlier]
            weights = weights[~is_outlier]
            iteration = iteration + 1

    return counts.groupBy(_GROUP_KEYS).applyInPandas(clip_group, _FIT_SCHEMA)


def _clip_distributed(counts: DataFrame, sigmas: float) -> DataFrame:
    value, weight = F.col("value"), F.col("weight")
    distance = F.abs(value - F.col("mean_value"))
    threshold = sigmas * F.col("deviation") + _TOLERANCE
    converged_fits = []
    counts = materialize(counts.select(*_GROUP_KEYS, "value", "weight"))
    for iteration in itertools.count():
        mean = weighted_mean(value, weight).alias("mean_value")
        means = materialize(counts.groupBy(_GROUP_KEYS).agg(mean))
        fits = materialize(
            join_lookup(counts, means, _GROUP_KEYS, "inner", ["value"])
            .groupBy(_GROUP_KEYS)
            .agg(
                F.sum(weight).alias("kept"),
                F.max("mean_value").alias("mean_value"),
                F.sqrt(weighted_mean(distance * distance, weight)).alias("deviation"),
                F.max(distance).alias("farthest"),
            )
        )
        has_outliers = F.col("farthest") > threshold
        converged_fits.append(
            fits.where(~has_outliers).withColumn("rounds", F.lit(iteration))
        )
        unconverged_fits = fits.where(has_outliers)
        if unconverged_fits.isEmpty():
            break
        inliers = join_lookup(
            counts, unconverged_fits, _GROUP_KEYS, "inner", ["value"]
        ).where(distance <= threshold)
        previous_counts = counts
        counts = materialize(inliers.select(counts.columns))
        release_materialized(previous_counts, means)
    release_materialized(counts, means)
    return reduce(DataFrame.unionByName, converged_fits).drop("farthest")
