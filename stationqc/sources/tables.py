"""Readers for the input tables in a data directory, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationqc import schemas
from stationqc.config import CALIBRATION_DIVISORS, VALID_RANGES, Ranges
from stationqc.sources.folders import HadoopDirectory

TABLE_SCHEMAS = {
    "logger_lines": schemas.LOGGER_LINES,
    "logger_files": schemas.LOGGER_FILES,
    "hourly_raw": schemas.HOURLY_RAW,
    "rain_raw": schemas.RAIN_RAW,
    "hourly_filtered": schemas.HOURLY_FILTERED,
    "stations": schemas.STATIONS,
    "calibrations": schemas.CALIBRATIONS,
    "recalibrations": schemas.RECALIBRATIONS,
    "review_notes": schemas.REVIEW_NOTES,
    "variable_ranges": schemas.VARIABLE_RANGES,
    "field_names": schemas.FIELD_NAMES,
}

DEFAULT_LOOKUPS = {
    "calibrations": list(CALIBRATION_DIVISORS),
    "variable_ranges": [
        (name, high, low) for name, (low, high) in VALID_RANGES.items()
    ],
    "field_names": [(label, name) for name, label in schemas.FIELD_LABELS.items()],
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table (a single file or a partitioned directory) with its declared schema."""
    if name in DEFAULT_LOOKUPS and not HadoopDirectory(spark, data_dir).holds(
        f"{name}.parquet"
    ):
        raise FileNotFoundError(
            f"{data_dir} has no {name} table. Check the folder's name, or store the built-in "
            "values there with the job write_default_lookups."
        )
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    return df.select(schemas.column_names(TABLE_SCHEMAS[name]))


def read_ranges(spark: SparkSession, data_dir: str) -> Ranges:
    """Collect the valid range of each checked measure (at most 24) for use as plan literals."""
    ranges_df = read_table(spark, data_dir, "variable_ranges")
    rows = ranges_df.filter(F.col("variable").isin(*schemas.MEASURES)).collect()
    ranges = {row.variable: (row.oor_min, row.oor_max) for row in rows}
    if len(ranges) < len(rows):
        raise ValueError(f"variable_ranges in {data_dir} lists a measure twice")
    return {name: ranges[name] for name in schemas.MEASURES if name in ranges}
