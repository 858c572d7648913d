"""Tests for logger line parsing. All input lines, including malformed ones, are synthetic."""

import math
import random
import re

from pyspark.sql import functions as F

from stationqc.operators import parsing
from stationqc.schemas import FIELD_LABELS, RAIN_FIELDS
from tests.builders import make_download_rows, make_df, make_logger_line, collect_sorted

NUMBER_PATTERN = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")


def parsed(spark, lines, *columns):
    parsed_df = parsing.parse_lines(
        make_df(spark, "logger_lines", make_download_rows("a.dat", lines))
    )
    return [row[1:] for row in collect_sorted(parsed_df, "line_no", *columns)]


def expected_number(text):
    return (
        float(text)
        if NUMBER_PATTERN.fullmatch(text) and math.isfinite(float(text))
        else None
    )


def test_parses_only_finite_decimal_numbers(spark):
    valid_fields = [".254", "0100", "+8.4E+02", " -5. ", "1e-400"]
    invalid_fields = [
        "",
        "NAN",
        "NaN",
        "NA",
        "Inf",
        "7.5f",
        "1d",
        "0x1p3",
        "\t5",
        "1e999",
        "1 2",
        "٣",
    ]
    rng, alphabet = random.Random(1), '0123456789+-.eE fd"#\\'
    random_fields = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(3000)
    ]
    fields = valid_fields + invalid_fields + random_fields
    expected = [expected_number(field) for field in fields]
    assert (
        expected[: len(valid_fields) + len(invalid_fields)]
        == [0.254, 100, 840, -5, 0] + [None] * 12
    )

    lines = [f"1,2021,1,100,{field},7" for field in fields]
    assert parsed(spark, lines, "X5", "X6") == [(value, 7.0) for value in expected]
    strings_df = make_df(spark, "id INT, X5 STRING", enumerate(fields))
    assert collect_sorted(parsing.coerce_numeric(strings_df, ["X5"])) == list(
        enumerate(expected)
    )


def test_non_integer_or_overflowing_keys_become_null(spark):
    cases = {
        "40.0,2.021e3,001, 100": (40, 2021, 1, 100),
        "40.5,2021.5,1e10,-2147483648": (None, None, None, -2147483648),
        "9007199254740993,0,-0,2147483648": (9007199254740993, 0, 0, None),
        "9223372036854775807.0": (9223372036854775807, None, None, None),
        "9223372036854775808": (None, None, None, None),
        " +4.2E1 ": (42, None, None, None),
        "-0.0": (0, None, None, None),
        "1e999999999": (None, None, None, None),
    }
    assert parsed(spark, cases, "X1", "X2", "X3", "X4") == list(cases.values())


def test_pads_or_truncates_ragged_lines_and_drops_blank_lines(spark):
    lines = [
        "40,2021,1,101,.254",
        "",
        make_logger_line("42,2021,1,100", width=27),
        "   ",
        make_logger_line("40,2021,1,100") + ",1" * 25_000,
        ",",
    ]
    assert parsed(spark, lines, "X5", "X27", "X28") == [
        (0.254, None, None),
        (10, 12.5, None),
        (10, 12.5, 20),
        (None, None, None),
    ]


def test_source_order_sorts_by_code_point_with_short_layout_file_last(spark):
    file_names = ["met42.dat", "met5.dat", "MET49.dat", "met49 copy.dat", "été.dat"]
    lines_df = make_df(
        spark,
        "logger_lines",
        [row for name in file_names for row in make_download_rows(name, ["1"])],
    )
    sorted_rows = lines_df.orderBy(parsing.source_order()).collect()
    assert [row.file_name for row in sorted_rows] == sorted(file_names[1:]) + [
        "met42.dat"
    ]


def test_year_prefilter_matches_filtering_after_parsing(spark):
    years = ["2021", " 2021.0 ", "2.021E3", "2021f", "\t2021", "2020", ""]
    rows = make_download_rows(
        "a.dat", [f"1,{year},1,100,5" for year in years] + ["2021"]
    )
    lines_df = make_df(spark, "logger_lines", rows)
    prefiltered_df = parsing.parse_logger_records(lines_df, [2021])
    assert collect_sorted(prefiltered_df) == collect_sorted(
        parsing.parse_logger_records(lines_df).filter(F.col("year") == 2021)
    )
    assert prefiltered_df.count() == 3


def test_unions_tables_with_different_layouts(spark):
    lines_df = make_df(
        spark,
        "logger_lines",
        make_download_rows("a.dat", [make_logger_line("1,2021,1,100")]),
    )
    labels = list(FIELD_LABELS.values())
    full_df = parsing.coerce_numeric(parsing.split_fields(lines_df), labels)
    short_df = parsing.coerce_numeric(parsing.split_fields(lines_df, 27), labels[:27])
    assert parsing.pad_short_layout(short_df).dtypes == full_df.dtypes
    union_df = parsing.union_stations([short_df, full_df, full_df])
    assert collect_sorted(union_df, "X27", "X28") == [
        (12.5, None),
        (12.5, 20),
        (12.5, 20),
    ]
    assert tuple(parsing.name_columns(full_df, RAIN_FIELDS).columns[3:]) == RAIN_FIELDS
