"""Rules for merging newly downloaded records into stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationqc.functions.clock import to_epoch_seconds
from stationqc.operators.parsing import name_columns, parse_lines
from stationqc.operators.records import dedup_first_by_key, rain_records
from stationqc.operators.selection import filter_not_null
from stationqc.schemas import MEASURES, RAIN_FIELDS, RECORD_KEY


def upsert_hourly(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch into the stored hourly table, overwriting all measures for matching keys.

    Both inputs must have one row per key. `action` is inserted, replaced or kept.
    """
    existing = stored.select(*RECORD_KEY, F.struct(*MEASURES).alias("old"))
    incoming = batch.select(*RECORD_KEY, F.struct(*MEASURES).alias("new"))
    action = (
        F.when(F.col("new").isNull(), "kept")
        .when(F.col("old").isNull(), "inserted")
        .otherwise("replaced")
    )
    return (
        existing.join(incoming, list(RECORD_KEY), "full")
        .withColumn("measures", F.coalesce("new", "old"))
        .select(*RECORD_KEY, "measures.*", action.alias("action"))
    )


def newest_versions(records: DataFrame) -> DataFrame:
    """Keep the latest downloaded record per key, breaking ties by file name, then line number."""
    with_age = records.withColumn("_age", -to_epoch_seconds(F.col("downloaded_at")))
    return dedup_first_by_key(with_age, order=("_age", "file_name", "line_no")).drop(
        "_age"
    )


def get_new_rain_records(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one complete rain record for each key in `lines` that is not already stored.

    Conflicting amounts are resolved by the latest download, then the largest amount.
    """
    rain = rain_records(name_columns(parse_lines(lines)))
    candidates = (
        filter_not_null(rain, *RAIN_FIELDS)
        .groupBy(*RECORD_KEY)
        .agg(F.max(F.struct("downloaded_at", "ppt"))["ppt"].alias("ppt"))
    )
    return candidates.join(
        stored.select(*RECORD_KEY).distinct(), list(RECORD_KEY), "left_anti"
    )
