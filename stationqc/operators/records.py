"""Build the hourly and minute-rain tables from parsed logger records.

Loggers mix two record types in one file. A rain record has no values after its fifth field, which
holds one minute's rainfall. A full record is treated as hourly unless its first five fields match
those of a rain record (using null-safe equality).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationqc.config import MISSING
from stationqc.functions.clock import is_on_the_hour
from stationqc.functions.logic import all_of, with_pushdown_barrier
from stationqc.functions.readings import is_sentinel
from stationqc.operators.calibration import calibrate
from stationqc.operators.joins import join_null_safe
from stationqc.schemas import FIELDS, MEASURES, RAIN_FIELDS, RECORD_KEY

# The fields that a rain record can populate, named as in the hourly schema.
LEADING_FIELDS = FIELDS[: len(RAIN_FIELDS)]
_TRAILING_FIELDS = FIELDS[len(RAIN_FIELDS) :]


def is_rain_record() -> Column:
    """Check whether fields 6 to 28 are all null, regardless of the source line's length."""
    return F.coalesce(*_TRAILING_FIELDS).isNull()


def with_full_record_flag(records_df: DataFrame) -> DataFrame:
    """Add `_full`, which is false for rain records. Filter on this, not on `is_rain_record`.

    A filter on 23 columns makes the optimizer infer a constraint for every combination of their
    downstream aliases, which takes longer than running any query.
    """
    return records_df.withColumn("_full", with_pushdown_barrier(~is_rain_record()))


def filter_full_records(records_df: DataFrame) -> DataFrame:
    """Keep the records that have a non-null value after their fifth field."""
    return with_full_record_flag(records_df).filter("_full").drop("_full")


def rain_records(records_df: DataFrame) -> DataFrame:
    """Keep the rain records, renaming the fifth field to `ppt` and dropping the trailing fields."""
    rain_df = (
        with_full_record_flag(records_df)
        .filter(~F.col("_full"))
        .drop("_full", *_TRAILING_FIELDS)
    )
    return rain_df.withColumnRenamed(LEADING_FIELDS[-1], "ppt")


def has_valid_key() -> Column:
    """Check that none of station, year, day and time is null or a sentinel."""
    return all_of(
        F.col(key).isNotNull() & ~is_sentinel(F.col(key)) for key in RECORD_KEY
    )


def dedup_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate on all columns except the source order `_ord`, keeping the first occurrence."""
    if "_ord" not in rows.columns:
        return rows.distinct()
    dedup_cols = [name for name in rows.columns if name != "_ord"]
    return rows.groupBy(dedup_cols).agg(F.min("_ord").alias("_ord"))


def deduplicate_with_counts(records_df: DataFrame) -> DataFrame:
    """Deduplicate records, keeping the lowest `_ord` and counting occurrences in `lines`."""
    return records_df.groupBy(*FIELDS).agg(
        F.min("_ord").alias("_ord"), F.count("*").alias("lines")
    )


def dedup_first_by_key(
    rows: DataFrame, keys: Sequence[str] = RECORD_KEY, order: Sequence[str] = ("_ord",)
) -> DataFrame:
    """Keep the first row for each key, sorted by the `order` columns.

    Partial aggregation means each task shuffles one row per key, however many it has read.
    """
    other_cols = [name for name in rows.columns if name not in (*keys, *order)]
    first_rows_df = rows.groupBy(*keys).agg(
        F.min(F.struct(*order, *other_cols)).alias("_first")
    )
    return first_rows_df.select(*keys, "_first.*").select(rows.columns)


def extract_minute_rain(records_df: DataFrame) -> DataFrame:
    """Return the distinct raw rain records, without filling, calibration or cleaning."""
    return rain_records(records_df).select(*RAIN_FIELDS).distinct()


def exclude_minute_rain(
    records_df: DataFrame, rain_df: DataFrame, lossless: bool = False
) -> DataFrame:
    """Return the hourly records. With `lossless`, keep full records that match a rain record."""
    full_df = filter_full_records(records_df)
    if lossless:
        return full_df
    rain_keys_df = rain_df.select(*RAIN_FIELDS).toDF(*LEADING_FIELDS)
    return join_null_safe(full_df, rain_keys_df, LEADING_FIELDS, "left_anti")


def drop_invalid_keys(records_df: DataFrame) -> DataFrame:
    """Drop records whose station, year, day or time is null or a sentinel."""
    return records_df.filter(has_valid_key())


def keep_on_the_hour(records_df: DataFrame) -> DataFrame:
    """Drop records whose time is 0 or not a multiple of 100."""
    return records_df.filter(is_on_the_hour(F.col("time")))


def fill_missing(
    rows: DataFrame, columns: Sequence[str] = MEASURES, sentinel: float = MISSING
) -> DataFrame:
    """Fill nulls in the given columns with a sentinel value."""
    return rows.fillna(sentinel, list(columns))


def deduplicate_hourly_records(
    records_df: DataFrame, lossless: bool = False
) -> DataFrame:
    """Keep the first hourly record, in source order, for each valid on-the-hour key.

    Equivalent to applying `exclude_minute_rain`, the key filters and `dedup_first_by_key`, but
    uses a single pass over the records and no join.
    """
    # Matching records share a key, so off-hour rain can be dropped before the first shuffle.
    valid_df = with_full_record_flag(keep_on_the_hour(drop_invalid_keys(records_df)))
    if not lossless:
        # Rain records sort first, so deduplication drops full records with the same leading fields.
        valid_df = valid_df.select(*FIELDS, "_ord", "_full")
        valid_df = dedup_first_by_key(valid_df, LEADING_FIELDS, order=("_full", "_ord"))
    return dedup_first_by_key(valid_df.filter("_full").drop("_full"))


def fill_and_calibrate(
    deduplicated_df: DataFrame, calibrations: DataFrame, keep_sentinels: bool = False
) -> DataFrame:
    """Select the hourly fields, fill null measures with -999 and apply the calibrations."""
    filled_df = fill_missing(deduplicated_df.select(*FIELDS))
    return calibrate(filled_df, calibrations, keep_sentinels=keep_sentinels)


def build_hourly_table(
    records_df: DataFrame,
    calibrations: DataFrame,
    lossless: bool = False,
    keep_sentinels: bool = False,
) -> DataFrame:
    """Return one filled and calibrated record per station and hour."""
    return fill_and_calibrate(
        deduplicate_hourly_records(records_df, lossless), calibrations, keep_sentinels
    )
