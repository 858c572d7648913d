"""Detect multivariate outliers in each station's hourly readings using Mahalanobis distance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationqc.functions.logic import all_of, with_pushdown_barrier
from stationqc.operators.joins import join_lookup
from stationqc.operators.selection import filter_not_null
from stationqc.sources.scratch import materialize

CORRELATED_MEASURES = ("airt", "rh", "vp", "cm1")

# A correlation matrix determinant below this threshold means the measures are collinear.
_MIN_DETERMINANT = 1e-9


def find_multivariate_outliers(
    filtered: DataFrame,
    measures: Sequence[str] = CORRELATED_MEASURES,
    limit: float = 20.0,
    min_rows: int = 100,
) -> DataFrame:
    """Return the hours whose squared Mahalanobis distance from the station mean exceeds `limit`.

    All stations are fitted in one aggregation, outliers included. Scoring uses column expressions.
    """
    readings = filter_not_null(filtered, "dt", *measures).select("sta", "dt", *measures)
    fits = materialize(_fit_station_gaussians(readings, measures, min_rows))
    nonsingular_fits = fits.filter(F.col("determinant") >= _MIN_DETERMINANT)
    scored = join_lookup(readings, nonsingular_fits, ["sta"], "inner", ["dt"])
    # Forward substitution whitens the deviations into uncorrelated z-scores.
    for i, name in enumerate(measures):
        explained = sum(
            F.col(f"factor_{i}_{k}") * F.col(f"score_{k}") for k in range(i)
        )
        residual = F.col(name) - F.col(f"mean_{i}") - explained
        scored = scored.withColumn(f"score_{i}", residual / F.col(f"factor_{i}_{i}"))
    squared_distance = sum(
        F.col(f"score_{i}") * F.col(f"score_{i}") for i in range(len(measures))
    )
    return (
        scored.withColumn("distance_sq", with_pushdown_barrier(squared_distance))
        .filter(F.col("distance_sq") > limit)
        .select("sta", "dt", "distance_sq", "training_rows")
    )


def _fit_station_gaussians(
    readings: DataFrame, measures: Sequence[str], min_rows: int
) -> DataFrame:
    """Compute each station's means, covariance Cholesky factor and correlation determinant."""
    lower_triangle = [(i, j) for i in range(len(measures)) for j in range(i + 1)]
    fits = (
        readings.groupBy("sta")
        .agg(
            F.count("*").alias("training_rows"),
            all_of(F.min(name) < F.max(name) for name in measures).alias("all_vary"),
            *(F.avg(name).alias(f"mean_{i}") for i, name in enumerate(measures)),
            *(
                F.covar_samp(measures[i], measures[j]).alias(f"cov_{i}_{j}")
                for i, j in lower_triangle
            ),
        )
        .filter((F.col("training_rows") >= min_rows) & F.col("all_vary"))
    )
    determinant = F.lit(1.0)
    for i, j in lower_triangle:
        explained = sum(
            F.col(f"factor_{i}_{k}") * F.col(f"factor_{j}_{k}") for k in range(j)
        )
        residual = F.col(f"cov_{i}_{j}") - explained
        if i == j:
            fits = fits.withColumn(
                f"factor_{i}_{i}", F.sqrt(F.when(residual > 0, residual))
            )
            determinant *= F.try_divide(F.col(f"factor_{i}_{i}") ** 2, f"cov_{i}_{i}")
        else:
            fits = fits.withColumn(
                f"factor_{i}_{j}", residual / F.col(f"factor_{j}_{j}")
            )
    covariance_columns = [f"cov_{i}_{j}" for i, j in lower_triangle]
    return fits.withColumn("determinant", determinant).drop(
        "all_vary", *covariance_columns
    )
