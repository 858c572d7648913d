"""Convert between wide format (one column per measure) and long format (one row per cell)."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationqc.functions.numbers import bit_mask
from stationqc.operators.selection import filter_not_null
from stationqc.schemas import HOUR_IDS, MEASURES


def to_long(
    wide_df: DataFrame,
    ids: Sequence[str] = HOUR_IDS,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Unpivot the measures into rows of the ID columns, `variable` and `value`, keeping nulls."""
    return wide_df.unpivot(list(ids), list(measures), "variable", "value")


def unpivot_non_null(
    wide_df: DataFrame, ids: Sequence[str], measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Unpivot the measures, dropping null values."""
    return filter_not_null(to_long(wide_df, ids, measures), "value")


def unpivot_where(
    wide_df: DataFrame, ids: Sequence[str], conditions: Mapping[str, Column]
) -> DataFrame:
    """Unpivot the non-null values that satisfy their measure's condition."""
    masked_cols = [
        F.when(condition, F.col(name)).alias(name)
        for name, condition in conditions.items()
    ]
    return unpivot_non_null(wide_df.select(*ids, *masked_cols), ids, list(conditions))


def measure_position(measures: Sequence[str] = MEASURES) -> Column:
    """Return the 1-based index of a long-format row's `variable` in `measures`."""
    return F.array_position(F.lit(list(measures)), F.col("variable")).cast("int")


def to_wide(
    long_df: DataFrame,
    ids: Sequence[str] = HOUR_IDS,
    measures: Sequence[str] = MEASURES,
    keys: Sequence[str] | None = None,
) -> DataFrame:
    """Pivot to one row per key, with the ID columns and one column per measure (null if absent).

    `keys` are the ID columns that uniquely identify a row, by default all of them. The query fails
    if a key has a duplicate measure. Unlike `pivot`, this needs a single shuffle, of rows that are
    already in wide format.
    """
    if len(measures) > 63:
        raise ValueError("to_wide takes at most 63 measures")
    keys = keys or ids
    selected_df = long_df.filter(F.col("variable").isin(*measures))
    indexed_df = selected_df.withColumn("_slot", measure_position(measures))
    wide_df = indexed_df.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in ids if name not in keys),
        *(
            F.max(F.when(F.col("_slot") == position, F.col("value"))).alias(name)
            for position, name in enumerate(measures, start=1)
        ),
        F.count("*").alias("_cells"),
        F.bit_count(F.bit_or(bit_mask(F.col("_slot")))).alias("_measures"),
    )
    error_message = F.concat(
        F.lit("a variable occurs twice for "), F.to_json(F.struct(*keys))
    )
    uniqueness_check = F.assert_true(
        F.col("_cells") == F.col("_measures"), error_message
    ).isNull()
    return wide_df.filter(uniqueness_check).select(*ids, *measures)
