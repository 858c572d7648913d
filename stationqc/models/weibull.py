"""Maximum-likelihood Weibull fits of wind speed, computed for all stations at once.

With y = ln(speed / max speed), the estimate of the shape k is the root of the increasing function

    g(k) = (mean of y, weighted by exp(k y)) - (unweighted mean of y) - 1 / k

and the scale is derived from the shape. Each Newton iteration is a single aggregation over the
speed value counts of the stations that have not yet converged.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationqc.functions.numbers import weighted_mean
from stationqc.operators.joins import join_lookup
from stationqc.operators.quantiles import value_counts
from stationqc.sources.scratch import materialize, release_materialized

# Newton's method converges quadratically, so a final step this small leaves an error near 1e-10.
_RELATIVE_TOLERANCE = 1e-5
_MAX_ITERATIONS = 100


def fit_weibull(
    filtered: DataFrame, variable: str = "ms", min_readings: int = 100
) -> DataFrame:
    """Fit the Weibull `shape`, `scale` and 99th percentile speed for each station.

    Calm (zero-speed) readings are excluded, as are stations whose speeds are all equal.
    """
    counts = materialize(
        value_counts(filtered.filter(F.col(variable) > 0), ["sta"], variable)
    )
    estimates = _compute_initial_estimates(counts, min_readings)
    has_converged = F.abs("step") <= _RELATIVE_TOLERANCE * F.col("shape")
    steps = []
    for _ in range(_MAX_ITERATIONS):
        steps.append(materialize(_compute_newton_steps(counts, estimates)))
        estimates = _update_estimates(steps[-1].filter(~has_converged))
        if estimates.isEmpty():
            fits = materialize(
                _extract_parameters(
                    reduce(DataFrame.union, steps).filter(has_converged)
                )
            )
            release_materialized(counts, *steps)
            return fits
    raise RuntimeError(f"the Weibull fit did not converge in {_MAX_ITERATIONS} steps")


def _compute_initial_estimates(counts: DataFrame, min_readings: int) -> DataFrame:
    """Estimate the shape by the method of moments, using Var(ln speed) = pi^2 / (6 k^2)."""
    log_speed = F.log("value")
    weight = F.col("weight")
    variance = (
        weighted_mean(log_speed**2, weight) - weighted_mean(log_speed, weight) ** 2
    )
    return (
        counts.groupBy("sta")
        .agg(
            ((F.sum(weight) >= min_readings) & (F.count("*") > 1)).alias(
                "can_be_fitted"
            ),
            F.max("value").alias("top"),
            (math.pi / F.sqrt(6 * F.greatest(variance, F.lit(1e-12)))).alias("shape"),
        )
        .filter("can_be_fitted")
        .select(
            "sta",
            "top",
            "shape",
            F.lit(0.0).alias("low"),
            F.lit(math.inf).alias("high"),
        )
    )


def _compute_newton_steps(counts: DataFrame, estimates: DataFrame) -> DataFrame:
    shape, weight = F.col("shape"), F.col("weight")
    y = F.log(F.col("value") / F.col("top"))
    tilted_weight = weight * F.exp(shape * y)
    tilted_mean = weighted_mean(y, tilted_weight)
    residual = tilted_mean - weighted_mean(y, weight) - 1 / shape
    derivative = weighted_mean(y * y, tilted_weight) - tilted_mean**2 + 1 / shape**2
    return (
        join_lookup(counts, estimates, ["sta"], "inner", ["value"])
        .groupBy(estimates.columns)
        .agg(
            F.sum(weight).alias("readings"),
            F.log(F.sum(tilted_weight) / F.sum(weight)).alias("log_mean_tilt"),
            tilted_mean.alias("tilted_mean"),
            (-residual / derivative).alias("step"),
        )
    )


def _update_estimates(steps: DataFrame) -> DataFrame:
    """Narrow the root bracket and take the Newton step, or bisect if the step would leave it."""
    shape, step = F.col("shape"), F.col("step")
    low = F.when(step > 0, shape).otherwise(F.col("low"))
    high = F.when(step < 0, shape).otherwise(F.col("high"))
    in_bracket = (shape + step > low) & (shape + step < high)
    next_shape = F.when(in_bracket, shape + step).otherwise((low + high) / 2)
    return steps.select(
        "sta", "top", next_shape.alias("shape"), low.alias("low"), high.alias("high")
    )


def _extract_parameters(steps: DataFrame) -> DataFrame:
    shape = F.col("shape") + F.col("step")
    # Extrapolate the log term linearly over the final step; its derivative is the tilted mean.
    log_mean_tilt = F.col("log_mean_tilt") + F.col("tilted_mean") * F.col("step")
    scale = F.col("top") * F.exp(log_mean_tilt / shape)
    return steps.select(
        "sta",
        "readings",
        shape.alias("shape"),
        scale.alias("scale"),
        (scale * F.pow(F.lit(math.log(100)), 1 / shape)).alias("speed_p99"),
    )
