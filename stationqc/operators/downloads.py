"""Operators on the raw line archive. A download is a full snapshot of one logger file."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationqc.functions import clock
from stationqc.functions.logic import with_pushdown_barrier
from stationqc.functions.numbers import parse_double, total, parse_exact_long
from stationqc.functions.readings import is_sentinel
from stationqc.operators.joins import join_lookup
from stationqc.operators.parsing import (
    field_count,
    is_blank,
    name_columns,
    parse_lines,
    with_fields,
)
from stationqc.operators.records import (
    drop_invalid_keys,
    filter_full_records,
    has_valid_key,
)
from stationqc.operators.selection import filter_not_null
from stationqc.operators.series import forward_fill
from stationqc.schemas import DOWNLOAD_KEY, FIELDS, MEASURES, RAIN_FIELDS, RECORD_KEY
from stationqc.sources.scratch import materialize

RAIN_WIDTH = len(RAIN_FIELDS)
HOURLY_WIDTHS = (len(FIELDS) - 1, len(FIELDS))

_SECONDS_PER_DAY = 86_400


def newest_download_times(lines: DataFrame) -> DataFrame:
    """Return the latest `downloaded_at` for each file name."""
    return lines.groupBy("file_name").agg(F.max("downloaded_at").alias("downloaded_at"))


def filter_latest_downloads(lines: DataFrame) -> DataFrame:
    """Keep the lines of each file's latest download."""
    latest_downloads = materialize(newest_download_times(lines))
    return join_lookup(lines, latest_downloads, DOWNLOAD_KEY, "left_semi", ["line_no"])


def with_next_download(df: DataFrame, lines: DataFrame) -> DataFrame:
    """Add `next_at`, the time of the file's next download in `lines`, or null if there is none."""
    return join_lookup(
        df,
        _get_next_downloads(_with_previous_download(lines)),
        DOWNLOAD_KEY,
        "left",
        ["line_no"],
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add `field_count` and `reason`, the first failed validation check or null for a valid line.

    Checks run in order: blank, bad_width, bad_key (unparseable or a sentinel), bad_clock (invalid
    date or time of day), off_hour (a full record not on the hour) and bad_value (an unparseable
    measure).
    """
    width, time = F.col("field_count"), F.col("time")
    has_valid_date = clock.date_from_day_of_year(
        F.col("year"), F.col("day")
    ).isNotNull()
    first_null_pos = F.array_position(
        F.array(*(F.isnull(name) for name in FIELDS)), True
    )
    reason = (
        F.when(is_blank(), "blank")
        .when(~width.isin(RAIN_WIDTH, *HOURLY_WIDTHS), "bad_width")
        .when(~has_valid_key(), "bad_key")
        .when(~(has_valid_date & clock.is_time_of_day(time)), "bad_clock")
        .when(width.isin(*HOURLY_WIDTHS) & ~clock.is_on_the_hour(time), "off_hour")
        .when(first_null_pos.between(1, width), "bad_value")
    )
    with_field_count = lines.withColumn("field_count", field_count())
    validated = name_columns(with_fields(with_field_count)).withColumn(
        "reason", with_pushdown_barrier(reason)
    )
    return validated.select(*with_field_count.columns, "reason")


def check_deliveries(
    lines: DataFrame, stations: DataFrame, fresh_from: datetime
) -> DataFrame:
    """Summarize each file's latest download, with one row per station and per unlisted file.

    `foreign_lines` counts lines with a different station number. `status` is unlisted, missing
    (never downloaded), stale (last downloaded before `fresh_from`) or ok.
    """
    # Group by the raw first field so each distinct string is parsed only once per download.
    first_field = F.col("first_field")
    line_counts = materialize(
        lines.groupBy(
            *DOWNLOAD_KEY, F.substring_index("line", ",", 1).alias("first_field")
        )
        .count()
        .select(
            *DOWNLOAD_KEY,
            parse_exact_long(parse_double(first_field), first_field).alias("sta"),
            "count",
        )
    )
    file_stats = (
        line_counts.groupBy(*DOWNLOAD_KEY)
        .agg(
            F.sum("count").alias("line_count"),
            total(F.when(~is_sentinel(F.col("sta")), F.col("count"))).alias(
                "numbered_lines"
            ),
        )
        .groupBy("file_name")
        .agg(
            F.count("*").alias("downloads"),
            F.max("downloaded_at").alias("last_download"),
            F.max_by("line_count", "downloaded_at").alias("line_count"),
            F.max_by("numbered_lines", "downloaded_at").alias("numbered_lines"),
        )
    )
    station_counts = line_counts.groupBy(
        "file_name", F.col("downloaded_at").alias("last_download"), "sta"
    ).agg(F.sum("count").alias("own_lines"))
    is_listed = F.col("sta").isNotNull()
    foreign_lines = F.when(
        is_listed, F.col("numbered_lines") - F.col("own_lines")
    ).otherwise(0)
    status = (
        F.when(~is_listed, "unlisted")
        .when(F.col("downloads") == 0, "missing")
        .when(F.col("last_download") < clock.timestamp_ntz_literal(fresh_from), "stale")
        .otherwise("ok")
    )
    return (
        stations.select("file_name", "sta")
        .join(file_stats, "file_name", "full")
        .join(station_counts, ["file_name", "last_download", "sta"], "left")
        .fillna(0, ["downloads", "line_count", "numbered_lines", "own_lines"])
        .select(
            "file_name",
            "sta",
            "downloads",
            "last_download",
            "line_count",
            foreign_lines.alias("foreign_lines"),
            status.alias("status"),
        )
    )


def compare_downloads(lines: DataFrame) -> DataFrame:
    """Count each download's distinct lines added, removed and kept since the previous download."""
    downloaded_at = F.col("downloaded_at")
    downloads = _with_previous_download(lines)
    # Emit each line twice: as current for its own download and as previous for the next one.
    diff_sides = F.array(
        F.struct(downloaded_at, F.lit(True).alias("is_current")),
        F.struct(
            F.col("next_at").alias("downloaded_at"), F.lit(False).alias("is_current")
        ),
    )
    exploded = join_lookup(
        lines, _get_next_downloads(downloads), DOWNLOAD_KEY, "left", ["line_no"]
    ).select("file_name", "line", F.inline(diff_sides))
    in_current = F.col("in_current")
    in_previous = F.col("in_previous")
    change_counts = (
        filter_not_null(exploded, "downloaded_at")
        .groupBy(*DOWNLOAD_KEY, "line")
        .agg(
            F.bool_or("is_current").alias("in_current"),
            F.bool_or(~F.col("is_current")).alias("in_previous"),
        )
        .groupBy(*DOWNLOAD_KEY)
        .agg(
            F.count_if(in_current & ~in_previous).alias("added"),
            F.count_if(~in_current & in_previous).alias("removed"),
            F.count_if(in_current & in_previous).alias("kept"),
        )
    )
    return downloads.join(change_counts, list(DOWNLOAD_KEY))


def compact_downloads(lines: DataFrame) -> DataFrame:
    """Deduplicate each file's lines, recording first and last seen times and an occurrence count."""
    line_history = lines.groupBy("file_name", "line").agg(
        F.min(F.struct("downloaded_at", "line_no")).alias("first"),
        F.max("downloaded_at").alias("last_seen"),
        F.count("*").alias("copies"),
    )
    latest_downloads = materialize(newest_download_times(lines)).toDF(
        "file_name", "newest"
    )
    return join_lookup(
        line_history, latest_downloads, ["file_name"], "inner", ["line"]
    ).select(
        "file_name",
        "line",
        F.col("first.downloaded_at").alias("first_seen"),
        F.col("first.line_no").alias("first_line_no"),
        "last_seen",
        "copies",
        (F.col("last_seen") == F.col("newest")).alias("in_newest"),
    )


def find_key_conflicts(lines: DataFrame) -> DataFrame:
    """Find valid keys with conflicting full records, and list the measures that differ."""
    records = filter_full_records(drop_invalid_keys(name_columns(parse_lines(lines))))
    counts_per_file = materialize(records.groupBy(*FIELDS, "file_name").count())
    # Conflicts are rare, so find their keys first and run the expensive comparison only on those.
    conflicting_keys = materialize(
        counts_per_file.select(*FIELDS)
        .distinct()
        .groupBy(*RECORD_KEY)
        .agg(F.count("*").alias("versions"))
        .filter(F.col("versions") > 1)
    )
    differing_measures = [
        F.when(
            (F.min(name) < F.max(name)) | F.count(name).between(1, F.count("*") - 1),
            name,
        )
        for name in MEASURES
    ]
    return (
        join_lookup(counts_per_file, conflicting_keys, RECORD_KEY, "inner", MEASURES)
        .groupBy(*RECORD_KEY, "versions")
        .agg(
            F.sum("count").alias("line_count"),
            F.count_distinct("file_name").alias("file_count"),
            F.concat_ws(",", *differing_measures).alias("differing"),
        )
    )


def _with_previous_download(lines: DataFrame) -> DataFrame:
    """Return the distinct downloads with `previous_at`, the time of the file's previous download."""
    downloaded_at = F.col("downloaded_at")
    return materialize(
        forward_fill(
            lines.select(*DOWNLOAD_KEY).distinct(),
            ["file_name"],
            clock.to_epoch_seconds(downloaded_at),
            {"previous_at": downloaded_at},
            include_own=False,
            block_size=_SECONDS_PER_DAY,
        )
    )


def _get_next_downloads(downloads: DataFrame) -> DataFrame:
    download_pairs = downloads.select("file_name", "previous_at", "downloaded_at")
    return download_pairs.toDF(*DOWNLOAD_KEY, "next_at")
