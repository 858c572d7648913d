"""Builders for small test tables. All readings and logger lines are synthetic."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stationqc.schemas import MEASURES, RECORD_KEY
from stationqc.sources.tables import DEFAULT_LOOKUPS, TABLE_SCHEMAS

DEFAULT_DOWNLOAD_TIME = datetime(2021, 2, 5, 6)

_DEFAULT_MEASURES_CSV = (
    "10,12,8,40,3,2,90,15,6,1,11,9,5,0,1,1,100,150,50,-888,-888,840,12.5,20"
)
DEFAULT_MEASURES = dict(zip(MEASURES, _DEFAULT_MEASURES_CSV.split(",")))

Rows = Iterable[Mapping | Sequence]


def make_logger_line(key: str, width: int = 28, **overrides) -> str:
    """Build an hourly logger line from a `sta,year,day,time` key, default values and overrides."""
    values = [str(value) for value in {**DEFAULT_MEASURES, **overrides}.values()]
    return ",".join([key, *values[: width - len(RECORD_KEY)]])


def make_download_rows(
    file_name: str,
    lines: Iterable[str],
    downloaded_at: datetime = DEFAULT_DOWNLOAD_TIME,
) -> list[tuple]:
    """Build the archive rows for one download."""
    return [
        (file_name, downloaded_at, line_no, line)
        for line_no, line in enumerate(lines, start=1)
    ]


def make_raw_row(sta: int, year: int, day: int, time: int, **overrides) -> dict:
    """Build an hourly_raw row from default values and overrides."""
    values = {name: float(text) for name, text in DEFAULT_MEASURES.items()}
    return {"sta": sta, "year": year, "day": day, "time": time, **values, **overrides}


def make_filtered_row(sta: int, dt: datetime, /, **columns) -> dict:
    """Build an hourly_filtered row with only the given measures populated."""
    return {
        "sta": sta,
        "dt": dt,
        "date": dt.date(),
        "year": dt.year,
        "month": dt.month,
        "day_of_month": dt.day,
        "day_of_year": dt.timetuple().tm_yday,
        "hour": dt.hour,
        **columns,
    }


def make_filtered_series(sta: int, start: datetime, **measures: Sequence) -> list[dict]:
    """Build hourly_filtered rows for consecutive hours from one list of values per measure."""
    return [
        make_filtered_row(
            sta, start + timedelta(hours=offset), **dict(zip(measures, values))
        )
        for offset, values in enumerate(zip(*measures.values(), strict=True))
    ]


def make_arrow_table(schema: str, rows: Rows) -> pa.Table:
    """Build an Arrow table from rows. `schema` is a DDL string or the name of an input table."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    column_names = arrow_schema.names
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(column_names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: Rows) -> DataFrame:
    """Build a DataFrame from rows."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), TABLE_SCHEMAS.get(schema, schema)
    )


def write_tables(data_dir: Path, **tables: Rows) -> str:
    """Write the input tables and default lookup tables to `data_dir` and return its path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in (DEFAULT_LOOKUPS | tables).items():
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def write_landing_file(landing_dir: Path, table_name: str, rows: Rows) -> None:
    """Write rows of an input table to a new Parquet file in `landing_dir`."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, optionally selecting only `columns`."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of each part file under `directory`."""
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*")}


def read_csv_lines(directory: Path) -> list[str]:
    """Read the lines of all part files under `directory`."""
    return [
        line
        for path in sorted(get_file_mtimes(directory))
        for line in path.read_text().splitlines()
    ]
