"""Row filters by year, station, report period and rank.

The date filters also restrict `year` when the column exists, so that partition pruning limits a
table partitioned by year to the one or two years involved.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationqc.config import REPORT_DAYS
from stationqc.functions.logic import all_of


def filter_year(df: DataFrame, years: Sequence[int]) -> DataFrame:
    """Keep the rows for the given years."""
    return df.filter(F.col("year").isin(*years))


def filter_stations(
    df: DataFrame,
    include: Sequence[int] | None = None,
    exclude: Sequence[int] | None = None,
) -> DataFrame:
    """Keep the stations in `include` (all if None), except those in `exclude`."""
    if include is not None:
        df = df.filter(F.col("sta").isin(*include))
    if exclude:
        df = df.filter(~F.col("sta").isin(*exclude))
    return df


def trailing_days(df: DataFrame, as_of: date, days: int = REPORT_DAYS) -> DataFrame:
    """Keep the `days` dates before `as_of` (exclusive), including across year boundaries."""
    start_date = as_of - timedelta(days)
    end_date = as_of - timedelta(1)
    if "year" in df.columns:
        df = df.filter(F.col("year").between(start_date.year, end_date.year))
    return df.filter(F.col("date").between(start_date, end_date))


def previous_day(df: DataFrame, as_of: date) -> DataFrame:
    """Keep the rows for the day before `as_of`."""
    return trailing_days(df, as_of, days=1)


def current_month_onward(df: DataFrame, as_of: date) -> DataFrame:
    """Keep the rows from the month of `as_of` through the end of that year."""
    return df.filter((F.col("year") == as_of.year) & (F.col("month") >= as_of.month))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, supports predicate pushdown."""
    return df.filter(all_of(F.col(name).isNotNull() for name in columns))


def preview(df: DataFrame, order_by: Sequence[str | Column], n: int = 6) -> DataFrame:
    """Return the first `n` rows in the given order."""
    return df.orderBy(*order_by).limit(n)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in `rank_col`.

    Spark limits each group to `n` rows per task before the shuffle, so large groups are safe.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)
