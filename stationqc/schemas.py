"""Column names and explicit schemas. The library never relies on schema inference."""

from pyspark.sql.types import StructType

# Measure columns of an hourly logger line (fields 5 to 28), in file order.
MEASURES = (
    "airt",
    "maxair",
    "minair",
    "rh",
    "ms",
    "vms",
    "dir",
    "sddir",
    "maxw",
    "minw",
    "cm1",
    "cm10",
    "vp",
    "ppt",
    "sm10",
    "sm30",
    "sol",
    "maxsol",
    "minsol",
    "evap",
    "th2o",
    "bar",
    "bat",
    "pan",
)
# Logger diagnostics. They have no configured valid range and are excluded from the export.
LOGGER_MEASURES = ("bat", "pan")

RECORD_KEY = ("sta", "year", "day", "time")
FIELDS = RECORD_KEY + MEASURES
RAIN_FIELDS = RECORD_KEY + ("ppt",)
FIELD_LABELS = {name: f"X{position}" for position, name in enumerate(FIELDS, start=1)}

DOWNLOAD_KEY = ("file_name", "downloaded_at")
LINE_KEY = DOWNLOAD_KEY + ("line_no",)

HOUR_IDS = ("sta", "dt", "date", "year", "month", "day_of_month", "day_of_year", "hour")
HOUR_KEY = ("sta", "year", "day_of_year", "hour")

RECORD_KEY_COLUMNS = "sta BIGINT, year INT, day INT, time INT"
LABELLED_KEY_COLUMNS = "X1 BIGINT, X2 INT, X3 INT, X4 INT"
LINE_KEY_COLUMNS = "file_name STRING, downloaded_at TIMESTAMP_NTZ, line_no BIGINT"
MEASURE_COLUMNS = ", ".join(f"{name} DOUBLE" for name in MEASURES)
LABELLED_MEASURE_COLUMNS = ", ".join(
    f"{FIELD_LABELS[name]} DOUBLE" for name in MEASURES
)
HOUR_ID_COLUMNS = (
    "sta BIGINT, dt TIMESTAMP_NTZ, date DATE, year INT, month INT, "
    "day_of_month INT, day_of_year INT, hour INT"
)

LOGGER_LINES = f"{LINE_KEY_COLUMNS}, line STRING"
LOGGER_FILES = "file_name STRING, downloaded_at TIMESTAMP_NTZ, content BINARY"
LOGGER_FIELDS = f"{LABELLED_KEY_COLUMNS}, {LABELLED_MEASURE_COLUMNS}"
PARSED_LINES = f"{LINE_KEY_COLUMNS}, {LOGGER_FIELDS}"
HOURLY_RAW = f"{RECORD_KEY_COLUMNS}, {MEASURE_COLUMNS}"
HOUR_VERSIONS = (
    f"{HOURLY_RAW}, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ, ended_by STRING"
)
HOURLY_EXPORT = ", ".join(
    [
        RECORD_KEY_COLUMNS,
        *(f"{name} DOUBLE" for name in MEASURES if name not in LOGGER_MEASURES),
    ]
)
RAIN_RAW = f"{RECORD_KEY_COLUMNS}, ppt DOUBLE"
SENTINEL_LOG = (
    f"{LABELLED_KEY_COLUMNS}, variable STRING, value DOUBLE, variable_name STRING"
)
HOURLY_FILTERED = f"{HOUR_ID_COLUMNS}, {MEASURE_COLUMNS}"
ERROR_LOG = (
    f"{HOUR_ID_COLUMNS}, variable STRING, value DOUBLE, "
    "out_of_range_flag INT, missing_flag INT, not_collected_flag INT"
)
SPLIT_CHECK = "total_rows BIGINT, rain_rows BIGINT, hourly_rows BIGINT, lost_rows BIGINT, rows_equal STRING"
AUDIT_COUNTS = "section STRING, item STRING, row_count BIGINT"

STATIONS = "sta BIGINT, site_id BIGINT, file_name STRING"
CALIBRATIONS = "sta BIGINT, solar DOUBLE, rain DOUBLE"
RECALIBRATIONS = (
    "recal_id BIGINT, sta BIGINT, sensor STRING, valid_from DATE, divisor DOUBLE"
)
REVIEW_NOTES = (
    "note_id BIGINT, sta BIGINT, variable STRING, "
    "from_dt TIMESTAMP_NTZ, to_dt TIMESTAMP_NTZ, remark STRING"
)
VARIABLE_RANGES = "variable STRING, oor_max DOUBLE, oor_min DOUBLE"
FIELD_NAMES = "x_header STRING, variable_name STRING"


def column_names(schema: str) -> list[str]:
    """Return the column names of a DDL schema, in order. Requires an active SparkSession."""
    return StructType.fromDDL(schema).names
