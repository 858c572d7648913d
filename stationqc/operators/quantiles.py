"""Exact summary statistics for groups that are too large for one task.

Spark's `percentile` collects all distinct values of a group in one task's memory. This module
first counts the values in narrow buckets (`_band`). The cumulative counts identify the bucket
containing each target rank, and only those few buckets are then sorted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationqc.functions.logic import any_of
from stationqc.operators.joins import join_null_safe

# The relative width of a bucket is about 1 / _BAND_RESOLUTION. The range of a double limits a
# group to under three million buckets, and real measures fill a few thousand.
_BAND_RESOLUTION = 2048


def value_counts(
    df: DataFrame, keys: Sequence[str], column: str = "value"
) -> DataFrame:
    """Count the rows per group and distinct `value`, including null, as `weight`."""
    return df.groupBy(*keys, F.col(column).alias("value")).agg(
        F.count("*").alias("weight")
    )


def describe_counts(
    counts_df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute summary statistics for each group of a `value_counts` table.

    Returns `null_count`, `value_count`, `min_value`, `mean_value`, `max_value` and one column for
    each named probability p. That quantile is linearly interpolated at position 1 + (n - 1)p of
    the n sorted values. A group with no non-null values has null statistics.
    """
    value = F.col("value")
    bucket = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BAND_RESOLUTION)
    bucketed_df = counts_df.withColumn("_band", bucket)

    positions = {
        name: (F.col("value_count") - 1) * p + 1 for name, p in quantiles.items()
    }
    ranks = [
        round_fn(pos) for pos in positions.values() for round_fn in (F.floor, F.ceil)
    ]
    has_target_rank = any_of(
        _contains_rank("_band_end", "_band_weight", rank) for rank in ranks
    )
    target_buckets_df = _aggregate_bands(bucketed_df, keys).filter(
        has_target_rank | (F.col("value_count") == 0)
    )

    cumulative_window = (
        Window.partitionBy(*keys, "_band")
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranked_df = join_null_safe(
        bucketed_df, target_buckets_df, [*keys, "_band"], "inner"
    ).withColumn(
        "_end",
        F.col("_band_end")
        - F.col("_band_weight")
        + F.sum("weight").over(cumulative_window),
    )

    def interpolate_quantile(position: Column) -> Column:
        lower = F.max(
            F.when(_contains_rank("_end", "weight", F.floor(position)), value)
        )
        upper = F.max(F.when(_contains_rank("_end", "weight", F.ceil(position)), value))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    stat_cols = ["null_count", "value_count", "min_value", "mean_value", "max_value"]
    return ranked_df.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in stat_cols),
        *(
            interpolate_quantile(position).alias(name)
            for name, position in positions.items()
        ),
    )


def _aggregate_bands(bucketed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per group and bucket, with the bucket's last rank and the group statistics."""
    is_null = F.col("value").isNull()
    bucket_stats_df = bucketed_df.groupBy(*keys, "_band").agg(
        F.sum(F.when(is_null, F.col("weight")).otherwise(0)).alias("_nulls"),
        F.sum(F.when(is_null, 0).otherwise(F.col("weight"))).alias("_band_weight"),
        F.sum(F.col("value") * F.col("weight")).alias("_sum"),
        F.min("value").alias("_min"),
        F.max("value").alias("_max"),
    )
    ordered_window = Window.partitionBy(*keys).orderBy("_band")
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    value_count = F.sum("_band_weight").over(group_window)
    return bucket_stats_df.select(
        *keys,
        "_band",
        "_band_weight",
        F.sum("_band_weight").over(ordered_window).alias("_band_end"),
        F.sum("_nulls").over(group_window).alias("null_count"),
        value_count.alias("value_count"),
        F.min("_min").over(group_window).alias("min_value"),
        F.try_divide(F.sum("_sum").over(group_window), value_count).alias("mean_value"),
        F.max("_max").over(group_window).alias("max_value"),
    )


def _contains_rank(last_rank_col: str, weight_col: str, rank: Column) -> Column:
    return (rank > F.col(last_rank_col) - F.col(weight_col)) & (
        rank <= F.col(last_rank_col)
    )
