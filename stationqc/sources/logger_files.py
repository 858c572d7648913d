"""Readers and writers for datalogger files: headerless CSV with 28, 27 or 5 fields per line.

A landing directory has one of two layouts:

    met49.dat                                       flat: one copy of each file
    downloaded_at=2021-02-05T06%3A00/met49.dat      partitioned by download time

The flat layout uses each file's modification time, in the session time zone, as its download time.

Downloads whose files no longer exist are restored from the line archive as a *bundle*: text files
in which each line is prefixed with its source metadata. A bundle therefore does not depend on row
order, and no file path is ever derived from the data.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationqc.functions.logic import with_pushdown_barrier
from stationqc.operators.downloads import newest_download_times
from stationqc.operators.joins import join_lookup
from stationqc.operators.parsing import parse_logger_records
from stationqc.operators.series import with_row_number
from stationqc.schemas import DOWNLOAD_KEY, LINE_KEY, LOGGER_LINES
from stationqc.sources.folders import HadoopDirectory
from stationqc.sources.scratch import materialize

DOWNLOAD_PARTITION_COLUMNS = ("downloaded_at TIMESTAMP_NTZ",)
LOGGER_FILE_GLOB = "*.dat"

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


def read_logger_files(
    spark: SparkSession,
    landing_dir: str,
    years: Sequence[int] | None = None,
    newest_only: bool = False,
) -> DataFrame:
    """Read a landing directory into 28 named, typed fields plus the source order column `_ord`.

    Short lines are padded with nulls and long lines are truncated. With `newest_only`, only each
    file's latest download is used, even if it is empty. Files are read in splits, with no shuffle.
    """
    text_df = _scan_text_files(spark, landing_dir)
    if not (newest_only and "downloaded_at" in text_df.columns):
        return parse_logger_records(
            add_line_sort_key(add_file_metadata(text_df)), years, "place"
        )
    latest_downloads_df = materialize(newest_download_times(_list_downloads(text_df)))
    min_downloaded_at = latest_downloads_df.agg(
        F.min("downloaded_at").cast("string")
    ).first()[0]
    recent_df = text_df.filter(
        F.col("downloaded_at") >= F.lit(min_downloaded_at).cast("timestamp_ntz")
    )
    lines_df = add_line_sort_key(add_file_metadata(recent_df))
    return parse_logger_records(
        join_lookup(
            lines_df, latest_downloads_df, DOWNLOAD_KEY, "left_semi", ["place"]
        ),
        years,
        "place",
    )


def read_logger_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read a landing directory into the line archive schema, numbering lines per download."""
    return assign_line_numbers(
        add_line_sort_key(add_file_metadata(_scan_text_files(spark, landing_dir)))
    )


def read_whole_files(spark: SparkSession, directory: str) -> DataFrame:
    """Return the `file_name` and `content` of each non-empty `.dat` file in a flat directory."""
    files_df = spark.read.load(
        directory, "binaryFile", _BINARY_FILE_SCHEMA, pathGlobFilter=LOGGER_FILE_GLOB
    )
    return files_df.select(
        _url_decode_path(F.col("_metadata.file_name")).alias("file_name"), "content"
    )


def write_bundle(lines_df: DataFrame, directory: str) -> None:
    """Write line archive rows to a new directory of text files, without sorting them."""
    source_columns = [
        F.hex("file_name"),
        F.col("downloaded_at").cast("string"),
        F.col("line_no"),
    ]
    lines_df.select(F.concat_ws("\t", *source_columns, "line")).write.text(directory)


def read_bundle(spark: SparkSession, directory: str) -> DataFrame:
    """Read the line archive rows written by `write_bundle`."""
    text_df = spark.read.schema(text_scan_schema(())).text(directory)
    hex_file_name, *other_fields = (F.get("parts", i) for i in range(len(LINE_KEY) + 1))
    row_struct = F.struct(F.unhex(hex_file_name), *other_fields).cast(
        f"struct<{LOGGER_LINES}>"
    )
    split_df = text_df.withColumn(
        "parts", with_pushdown_barrier(F.split("value", "\t", len(LINE_KEY) + 1))
    )
    return split_df.select(row_struct.alias("row")).select("row.*")


def text_scan_schema(partition_columns: Sequence[str]) -> str:
    """Return the DDL schema of a text scan with the given partition columns."""
    return ", ".join(["value STRING", *partition_columns])


def add_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add the file name, download time and split offset to a batch or streaming text scan."""
    modified_at = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    return text_df.select(
        _url_decode_path(F.col("_metadata.file_name")).alias("file_name"),
        (
            "downloaded_at"
            if "downloaded_at" in text_df.columns
            else modified_at.alias("downloaded_at")
        ),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("line"),
    )


def add_line_sort_key(lines_df: DataFrame) -> DataFrame:
    """Add `place`, a sort key for file order within a download. Call this before any shuffle."""
    # A single task reads each split sequentially, so the order is stable across task retries.
    return lines_df.withColumn(
        "place", F.struct("split", F.monotonically_increasing_id().alias("row"))
    )


def assign_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Convert the `place` sort key to 1-based line numbers within each download."""
    numbered_df = with_row_number(
        lines_df, DOWNLOAD_KEY, "place", F.col("split"), "line_no"
    )
    return numbered_df.select(*LINE_KEY, "line")


def _scan_text_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    last_partition = HadoopDirectory(spark, landing_dir).last_name("downloaded_at=*")
    schema = text_scan_schema(DOWNLOAD_PARTITION_COLUMNS if last_partition else ())
    return spark.read.schema(schema).text(landing_dir)


def _list_downloads(text_df: DataFrame) -> DataFrame:
    """List downloads from the scan's existing file listing, since empty files produce no rows."""
    paths = pa.table({"path": pa.array(text_df.inputFiles(), pa.string())})
    partition_value = F.regexp_extract("path", "/downloaded_at=([^/]*)/[^/]*$", 1)
    return text_df.sparkSession.createDataFrame(paths).select(
        _url_decode_path(F.substring_index("path", "/", -1)).alias("file_name"),
        _url_decode_path(_url_decode_path(partition_value))
        .try_cast("timestamp_ntz")
        .alias("downloaded_at"),
    )


def _url_decode_path(path_part: Column) -> Column:
    return F.url_decode(F.replace(path_part, F.lit("+"), F.lit("%2B")))
