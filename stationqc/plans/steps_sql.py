"""DuckDB SQL equivalents of the jobs in `steps`."""

from stationqc.plans import shared_sql as sql
from stationqc.schemas import FIELDS, MEASURES

_SOURCE_COLUMNS = "file_name, downloaded_at, line_no"
_NUMERIC_FIELDS = ", ".join(
    f"{sql.number(f'f[{i}]')} AS X{i}" for i in range(1, len(FIELDS) + 1)
)


def _calibration_query(table: str, sensor: str, measures: tuple[str, ...]) -> str:
    calibrated_columns = sql.join_terms(
        measures, lambda name: f"{name} / coalesce({sensor}, 1) AS {name}"
    )
    return f"SELECT t.* REPLACE ({calibrated_columns}) FROM ({table}) t LEFT JOIN calibrations USING (sta)"


def _first(table: str, keys: str) -> str:
    row_number = f"row_number() OVER (PARTITION BY {keys} ORDER BY {sql.SOURCE_ORDER})"
    return f"FROM ({table}) QUALIFY {row_number} = 1"


def _mask_out_of_range(name: str) -> str:
    return f"if({name} <> -888 AND {sql.out_of_range(name)}, -999, {name}) AS {name}"


def _flag_query(
    condition: str, out_of_range: int, missing: int, not_collected: int
) -> str:
    return f"""
    SELECT {sql.ID_COLUMNS}, variable, value, {out_of_range} AS out_of_range_flag,
        {missing} AS missing_flag, {not_collected} AS not_collected_flag
    FROM ({SPLIT_UNCHECKED}) WHERE checked AND {condition}"""


READ_LOGGER_FILES = f"SELECT * EXCLUDE (line) FROM {sql.records()}"
PAD_SHORT_LAYOUT = f"""
SELECT {_SOURCE_COLUMNS}, len(f) < 28 AS padded, {_NUMERIC_FIELDS}
FROM (SELECT *, string_split(line, ',') AS f FROM logger_lines) WHERE trim(line, ' ') <> ''
"""
UNION_STATIONS = f"SELECT * EXCLUDE (padded) FROM ({PAD_SHORT_LAYOUT})"
COERCE_NUMERIC = UNION_STATIONS
NAME_COLUMNS = READ_LOGGER_FILES
FILTER_YEAR = f"{NAME_COLUMNS} WHERE year = 2021"
DEDUP_ROWS = _first(FILTER_YEAR, sql.join_terms(FIELDS))
EXCLUDE_MINUTE_RAIN = f"""
WITH once AS MATERIALIZED ({DEDUP_ROWS}) FROM once r WHERE {sql.is_hourly("once")}
"""
FILL_MISSING = f"""
SELECT * REPLACE ({sql.join_terms(MEASURES, "coalesce({0}, -999) AS {0}".format)})
FROM ({EXCLUDE_MINUTE_RAIN})
"""
CALIBRATE_SOLAR = _calibration_query(FILL_MISSING, "solar", ("sol", "maxsol", "minsol"))
CALIBRATE_PRECIP = _calibration_query(CALIBRATE_SOLAR, "rain", ("ppt",))
DROP_INVALID_KEYS = f"FROM ({CALIBRATE_PRECIP}) WHERE {sql.VALID_KEY}"
DEDUP_FIRST_BY_KEY = _first(DROP_INVALID_KEYS, sql.KEY)
KEEP_ON_THE_HOUR = f"FROM ({DEDUP_FIRST_BY_KEY}) WHERE {sql.ON_THE_HOUR}"

MISSING_VALUE_LOG = f"FROM {sql.sentinel_log(sql.DISTINCT_HOURLY)} WHERE value = -999"
NOT_COLLECTED_LOG = f"FROM {sql.sentinel_log(sql.DISTINCT_HOURLY)} WHERE value = -888"
DERIVE_TIMESTAMP = f"""
SELECT {sql.join_terms(FIELDS)}, date, hour, dt FROM {sql.with_calendar_columns(sql.DISTINCT_HOURLY)}
"""
DERIVE_CALENDAR = f"SELECT {sql.ID_COLUMNS}, {sql.join_terms(MEASURES)} FROM {sql.with_calendar_columns(sql.DISTINCT_HOURLY)}"
RESET_OUT_OF_RANGE = f"SELECT {sql.ID_COLUMNS}, {sql.join_terms(MEASURES, _mask_out_of_range)} FROM ({DERIVE_CALENDAR})"
SENTINELS_TO_NULL = f"FROM {sql.filtered_table(sql.DISTINCT_HOURLY)}"
TO_LONG = (
    f"FROM {sql.cells(sql.with_calendar_columns(sql.DISTINCT_HOURLY), sql.ID_COLUMNS)}"
)
SPLIT_UNCHECKED = f"""
SELECT *, oor_min IS NOT NULL AS checked {TO_LONG} LEFT JOIN variable_ranges USING (variable)
"""
FLAG_OUT_OF_RANGE = _flag_query(sql.IS_OUT_OF_RANGE, 1, 1, 0)
FLAG_MISSING = _flag_query("value = -999", 0, 1, 0)
FLAG_NOT_COLLECTED = _flag_query("value = -888", 0, 0, 1)
REJOIN_UNCHECKED = f"""
SELECT {sql.ID_COLUMNS}, variable, if({sql.IS_OUT_OF_RANGE}, -999, value) AS value
{TO_LONG} LEFT JOIN variable_ranges USING (variable)
"""

WIND_COMPONENTS = """
SELECT *, vms * sin(radians(dir)) AS ue, vms * cos(radians(dir)) AS un FROM hourly_filtered
"""
FILTER_STATIONS = "FROM hourly_filtered WHERE sta <> 42"
TRAILING_DAYS = "FROM hourly_filtered WHERE date BETWEEN '2021-01-29' AND '2021-02-04'"
PREVIOUS_DAY = "FROM hourly_filtered WHERE date = '2021-02-04'"
CURRENT_MONTH_ONWARD = "FROM hourly_filtered WHERE year = 2021 AND month >= 2"
DAILY_PRECIP = """
SELECT sta, date, coalesce(sum(ppt), 0) AS precip_total_mm, count(ppt) AS no_hrly_records
FROM hourly_filtered WHERE date IS NOT NULL GROUP BY sta, date
"""
DAILY_VECTOR_WIND = f"""
SELECT sta, date, vector_speed, vector_dir FROM {sql.daily_weather("hourly_filtered")}
"""
