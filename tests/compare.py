"""Helpers for comparing job output with reference results from DuckDB."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        return pa.table(connection.sql(query))


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats may differ by `tolerance`."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    assert [column.null_count for column in actual] == [
        column.null_count for column in expected
    ]
    actual_pdf = _to_sorted_pandas(actual)
    expected_pdf = _to_sorted_pandas(expected)
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    pd.testing.assert_frame_equal(
        actual_pdf.drop(columns=float_columns),
        expected_pdf.drop(columns=float_columns),
        check_exact=True,
    )
    pd.testing.assert_frame_equal(
        actual_pdf[float_columns],
        expected_pdf[float_columns],
        rtol=tolerance,
        atol=tolerance,
    )


def assert_matches_sql(
    result_df: DataFrame, query: str, data_dir: str, tolerance: float = 1e-9
) -> None:
    """Assert that `result_df` matches the output of `query` on the tables in `data_dir`."""
    assert_same_rows(result_df.toArrow(), run_sql(query, data_dir), tolerance)


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    )
    return sorted_table.to_pandas(integer_object_nulls=True)
