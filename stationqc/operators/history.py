"""Version history (SCD Type 2) of each station hour across successive downloads.

The `offer` column holds a file's candidate records for an hour, taken from its latest download at
that time. Most downloads leave the candidates unchanged, so only change events are kept, and the
hourly table's deduplication rules are evaluated only at those timestamps.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationqc.config import LAST_FILE, MISSING
from stationqc.functions.clock import timestamp_ntz_literal
from stationqc.operators.calibration import calibrate
from stationqc.operators.downloads import with_next_download
from stationqc.operators.parsing import name_columns, parse_lines
from stationqc.operators.records import (
    drop_invalid_keys,
    keep_on_the_hour,
    with_full_record_flag,
)
from stationqc.schemas import DOWNLOAD_KEY, FIELDS, MEASURES, RECORD_KEY


def build_hourly_versions(lines: DataFrame, calibrations: DataFrame) -> DataFrame:
    """Build one calibrated row per station hour and validity interval.

    A version is valid from `valid_from` until `valid_to`, and `ended_by` is revised or withdrawn.
    `valid_to` and `ended_by` are null for the current version. Reverting to earlier values starts
    a new version; unchanged values from a different file or line do not.
    """
    resolved = _resolve_hourly_values(_get_file_changes(lines))
    key_window = Window.partitionBy(*RECORD_KEY).orderBy("moment")
    values = F.col("values")
    valid_to = F.lead("moment").over(key_window)
    ended_by = F.when(F.lead(values).over(key_window).isNotNull(), "revised").when(
        valid_to.isNotNull(), "withdrawn"
    )
    versions = (
        resolved.withColumn(
            "unchanged", values.eqNullSafe(F.lag(values).over(key_window))
        )
        .filter(~F.col("unchanged"))
        .withColumns({"valid_to": valid_to, "ended_by": ended_by})
        .filter(values.isNotNull())
        .select(
            *RECORD_KEY,
            *(values[index].alias(name) for index, name in enumerate(MEASURES)),
            F.col("moment").alias("valid_from"),
            "valid_to",
            "ended_by",
        )
    )
    return calibrate(versions, calibrations)


def get_hourly_snapshot(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return the hourly table based on the downloads up to and including `as_of`."""
    as_of_ts = timestamp_ntz_literal(as_of)
    valid_to = F.col("valid_to")
    is_active = (F.col("valid_from") <= as_of_ts) & (
        valid_to.isNull() | (valid_to > as_of_ts)
    )
    return versions.filter(is_active).select(*FIELDS)


def _get_file_changes(lines: DataFrame) -> DataFrame:
    """Emit an event at each `moment` when a file's candidate records for an hour change.

    An empty `offer` is a tombstone: the hour was removed from the file.
    """
    records = with_full_record_flag(
        keep_on_the_hour(drop_invalid_keys(name_columns(parse_lines(lines))))
    )
    filled_values = F.array(*(F.coalesce(name, F.lit(MISSING)) for name in MEASURES))
    record = F.struct("_full", "airt", filled_values.alias("values")).alias("record")
    candidates = F.sort_array(F.collect_list(F.struct("line_no", record)))["record"]
    per_download = (
        with_next_download(records, lines)
        .repartition(*RECORD_KEY, "file_name")
        .groupBy(*RECORD_KEY, *DOWNLOAD_KEY, "next_at")
        .agg(candidates.alias("offer"))
    )

    file_window = Window.partitionBy(*RECORD_KEY, "file_name").orderBy("downloaded_at")
    downloaded_at = F.col("downloaded_at")
    next_at = F.col("next_at")
    candidates = F.col("offer")
    is_unchanged = (F.lag(next_at).over(file_window) == downloaded_at) & (
        F.lag(candidates).over(file_window) == candidates
    )
    is_retained = next_at.eqNullSafe(F.lead(downloaded_at).over(file_window))
    changes = F.array(
        F.struct(F.col("begins").alias("moment"), candidates),
        F.struct(
            F.col("ends").alias("moment"), F.slice(candidates, 1, 0).alias("offer")
        ),
    )
    event_times = {
        "begins": F.when(is_unchanged, None).otherwise(downloaded_at),
        "ends": F.when(~is_retained, next_at),
    }
    events = per_download.withColumns(event_times).select(
        *RECORD_KEY, "file_name", F.inline(changes)
    )
    return events.filter(F.col("moment").isNotNull())


def _resolve_hourly_values(changes: DataFrame) -> DataFrame:
    """Resolve each hour's `values` at every change event, or null if no hourly record qualifies."""
    key_window = Window.partitionBy(*RECORD_KEY)
    # The default range frame includes tied timestamps, so simultaneous downloads apply together.
    source_window = Window.partitionBy(*RECORD_KEY, "source").orderBy("moment")
    source_candidates = F.when(F.col("source") == F.col("file_name"), F.col("offer"))
    active_candidates = (
        changes.withColumn("sources", F.collect_set("file_name").over(key_window))
        .withColumn("source", F.explode("sources"))
        .withColumn("offer", F.last(source_candidates, True).over(source_window))
        .select(*RECORD_KEY, "moment", "source", F.posexplode_outer("offer"))
        .select(*RECORD_KEY, "moment", "source", "pos", "col.*")
    )
    sort_key = F.struct(F.col("source") == LAST_FILE, "source", "pos").alias("order")
    first_full_record = F.min(F.when(F.col("_full"), F.struct(sort_key, "values")))
    grouped_by_airt = active_candidates.groupBy(*RECORD_KEY, "moment", "airt")
    non_rain_records = grouped_by_airt.agg(
        F.when(F.bool_and("_full"), first_full_record).alias("first")
    )
    return non_rain_records.groupBy(*RECORD_KEY, "moment").agg(
        F.min("first")["values"].alias("values")
    )
