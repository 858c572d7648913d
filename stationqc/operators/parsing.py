"""Parse raw logger text into typed records.

A line is blank if it is empty or all spaces. Every other line is split on commas into 28 fields:
station, year, day of year, HHMM time and the 24 measures. Missing and unparseable fields become
null, and fields after the 28th are ignored. The first four fields must be integers.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationqc.config import LAST_FILE
from stationqc.functions.logic import with_pushdown_barrier
from stationqc.functions.numbers import (
    parse_double,
    parse_double_array,
    whole_int,
    parse_exact_long,
)
from stationqc.operators.selection import filter_year
from stationqc.schemas import FIELD_LABELS, FIELDS, LOGGER_FIELDS, column_names


def split_into_lines(files: DataFrame) -> DataFrame:
    """Explode the binary `content` column into one row per `line`, with a 1-based `line_no`.

    Lines end at CRLF, LF or CR, and one leading byte-order mark is stripped. ISO-8859-1 decodes
    each byte to one character, so an invalid byte corrupts only its own field and cannot consume
    a delimiter.
    """
    text = F.regexp_replace(F.decode("content", "ISO-8859-1"), r"\A\xEF\xBB\xBF", "")
    lines = files.select(
        "*", F.posexplode(F.split(text, r"\r\n?|\n")).alias("line_no", "line")
    )
    return lines.withColumn("line_no", F.col("line_no").cast("bigint") + 1).drop(
        "content"
    )


def is_blank(line_col: str = "line") -> Column:
    """Return whether the line is empty or all spaces."""
    return F.trim(line_col) == ""


def field_count(line_col: str = "line") -> Column:
    """Count the comma-separated fields in the line (the number of commas plus one)."""
    return (
        F.octet_length(line_col) - F.octet_length(F.replace(line_col, F.lit(","))) + 1
    )


def with_fields(lines: DataFrame) -> DataFrame:
    """Parse `line` into the numeric columns X1 to X28 of `LOGGER_FIELDS`, keeping every row."""
    labels = column_names(LOGGER_FIELDS)
    station, *values = (F.get("_numbers", index) for index in range(len(labels)))
    key = F.struct(
        parse_exact_long(station, F.substring_index("line", ",", 1)),
        *map(whole_int, values[:3]),
    )
    return (
        lines.withColumn(
            "_numbers",
            with_pushdown_barrier(parse_double_array(F.col("line"), len(labels))),
        )
        .withColumn("_key", with_pushdown_barrier(key))
        .select(*lines.columns, "_key.*", *values[3:])
        .toDF(*lines.columns, *labels)
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and parse the rest into fields X1 to X28."""
    return with_fields(lines.filter(~is_blank()))


def source_order(position_col: str = "line_no", last_file: str = LAST_FILE) -> Column:
    """Build a sort key from file name (with `last_file` last), download time and position."""
    is_last = (F.col("file_name") == last_file).alias("is_last")
    return F.struct(is_last, "file_name", "downloaded_at", position_col)


def prefilter_by_year(lines: DataFrame, years: Sequence[int] | None) -> DataFrame:
    """Drop most lines from other years before parsing, using a lenient cast of the second field."""
    if years is None:
        return lines
    year_field = F.substring_index(F.substring_index("line", ",", 2), ",", -1)
    return lines.filter(year_field.try_cast("double").isin(*years))


def parse_logger_records(
    lines: DataFrame, years: Sequence[int] | None = None, position_col: str = "line_no"
) -> DataFrame:
    """Parse lines into 28 named fields and the sort key `_ord`, optionally filtered by year."""
    parsed = name_columns(parse_lines(prefilter_by_year(lines, years)))
    records = parsed.select(*FIELDS, source_order(position_col).alias("_ord"))
    return records if years is None else filter_year(records, years)


def name_columns(df: DataFrame, layout: Sequence[str] = FIELDS) -> DataFrame:
    """Rename X1, X2, ... to the column names in `layout`, and drop the remaining X columns."""
    labels = list(FIELD_LABELS.values())
    return df.withColumnsRenamed(dict(zip(labels, layout))).drop(*labels[len(layout) :])


def split_fields(lines: DataFrame, width: int = len(FIELDS)) -> DataFrame:
    """Drop blank lines and replace `line` with its first `width` fields as string columns."""
    fields = with_pushdown_barrier(F.split("line", ",", width + 1))
    field_columns = {f"X{index + 1}": F.get("line", index) for index in range(width)}
    return (
        lines.filter(~is_blank())
        .withColumn("line", fields)
        .withColumns(field_columns)
        .drop("line")
    )


def coerce_numeric(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse string columns as doubles. Unparseable values become null, and no rows are dropped."""
    return df.withColumns({name: parse_double(F.col(name)) for name in columns})


def pad_short_layout(df: DataFrame, width: int = len(FIELDS)) -> DataFrame:
    """Add any columns up to X<width> that are missing from a logger's schema, as null doubles."""
    labels = (f"X{position}" for position in range(1, width + 1))
    missing_labels = [label for label in labels if label not in df.columns]
    return df.select(
        "*", *(F.lit(None).cast("double").alias(label) for label in missing_labels)
    )


def union_stations(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames of several loggers by column name, keeping duplicate rows."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
