"""Shared SQL fragments for the `*_sql` modules, which reimplement the jobs in plain DuckDB SQL.

Each reference query computes a job's result for its default arguments, favouring clarity over
scalability. The queries read the input tables as views of the same names, and the tests compare
every job's output with its reference query.
"""

from collections.abc import Callable, Iterable

from stationqc.config import SENSOR_BY_MEASURE
from stationqc.schemas import FIELDS, MEASURES


def join_terms(
    names: Iterable[str], to_sql: Callable[[str], str] = str, separator: str = ", "
) -> str:
    """Apply `to_sql` to each name and join the results with `separator`."""
    return separator.join(to_sql(name) for name in names)


def number(text: str) -> str:
    """Parse a text field as a finite DOUBLE, or NULL if it is not a valid number."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"try_cast(trim({text}, ' ') AS DOUBLE)"
    is_numeric = f"regexp_full_match({text}, '{pattern}') AND isfinite({value})"
    return f"CASE WHEN {is_numeric} THEN {value} END"


def cast_if_integer(value: str, sql_type: str) -> str:
    """Cast a whole number to `sql_type`; any other value becomes NULL."""
    return (
        f"CASE WHEN {value} = floor({value}) THEN try_cast({value} AS {sql_type}) END"
    )


def round_half_even(value: str, decimals: int) -> str:
    """Round to nine decimal places, then to `decimals` places using half-even rounding."""
    scaled = f"(round(({value}) * 1e9) / 1e{9 - decimals})"
    rounded = (
        f"CASE WHEN {scaled} - floor({scaled}) = 0.5 THEN 2 * round({scaled} / 2) "
        f"ELSE round({scaled}) END"
    )
    return f"({rounded} / 1e{decimals} + 0)"


def to_mph(speed: str) -> str:
    """Convert a speed from m/s to mph, rounded to two decimal places."""
    return round_half_even(f"{speed} * 2.23694e0", 2)


def date_from_day_of_year(year: str = "year", day: str = "day") -> str:
    """Convert a year and day of year to a date, or NULL if either is invalid."""
    return f"""CASE WHEN {year} BETWEEN 1900 AND 2999 THEN
        CASE WHEN {day} BETWEEN 1 AND dayofyear(make_date({year}, 12, 31))
        THEN make_date({year}, 1, 1) + ({day} - 1) END END"""


def out_of_range(measure: str) -> str:
    """Build a predicate for a measure being out of range; false if it has no configured range."""
    range_lookup = f"FROM variable_ranges WHERE variable = '{measure}'"
    return (
        f"coalesce({measure} < (SELECT oor_min {range_lookup}) "
        f"OR {measure} > (SELECT oor_max {range_lookup}), false)"
    )


def valid(measure: str) -> str:
    """Replace a measure's sentinel and out-of-range values with NULL."""
    is_valid = f"{measure} NOT IN (-999, -888) AND NOT {out_of_range(measure)}"
    return f"CASE WHEN {is_valid} THEN {measure} END"


def cells(table: str, id_columns: str, measures: Iterable[str] = MEASURES) -> str:
    """Unpivot a table to long format, keeping NULL values."""
    return f"""(SELECT {id_columns}, unnest([{join_terms(measures, repr)}]) AS variable,
        unnest([{join_terms(measures)}]) AS value FROM {table})"""


def records(lines: str = "logger_lines") -> str:
    """Parse non-blank logger lines into their 28 named fields."""
    columns = ", ".join(
        f"{number(f'f[{i}]')} AS {name}" for i, name in enumerate(FIELDS, 1)
    )
    keys = join_terms(
        ("year", "day", "time"),
        lambda key: f"{cast_if_integer(key, 'INTEGER')} AS {key}",
    )
    return f"""(SELECT * REPLACE ({cast_if_integer("sta", "BIGINT")} AS sta, {keys}) FROM (
        SELECT file_name, downloaded_at, line_no, line, {columns}
        FROM (SELECT *, string_split(line, ',') AS f FROM {lines} WHERE trim(line, ' ') <> '')))"""


def is_hourly(table: str) -> str:
    """Build an anti-join predicate: no rain record in `table` matches `r` on the leading fields."""
    join_condition = join_terms(
        FIELDS[:5], lambda name: f"m.{name} IS NOT DISTINCT FROM r.{name}", " AND "
    )
    return f"NOT EXISTS (FROM (FROM {table} WHERE {IS_RAIN}) m WHERE {join_condition})"


def hourly_table(lines: str, of_years: str = "year = 2021") -> str:
    """Build the deduplicated, calibrated hourly table from logger lines."""

    def calibrate_measure(name: str) -> str:
        divisor = SENSOR_BY_MEASURE.get(name, "NULL")
        return f"coalesce({name}, -999) / coalesce({divisor}, 1) AS {name}"

    return f"""(
    WITH parsed AS MATERIALIZED (FROM {records(lines)} WHERE {of_years})
    SELECT {KEY}, {join_terms(MEASURES, calibrate_measure)}
    FROM (
        FROM parsed r WHERE {is_hourly("parsed")} AND {VALID_KEY} AND {ON_THE_HOUR}
        QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY {SOURCE_ORDER}) = 1
    ) LEFT JOIN calibrations USING (sta))"""


def sentinel_log(hourly: str) -> str:
    """Select the sentinel cells of an hourly table, joined with their field labels."""
    return f"""(
    SELECT sta AS X1, year AS X2, day AS X3, time AS X4, x_header AS variable, value, variable_name
    FROM (
        SELECT *, 'X' || (4 + list_position([{join_terms(MEASURES, repr)}], variable)) AS x_header
        FROM {cells(hourly, KEY)} WHERE value IN (-999, -888)
    ) LEFT JOIN field_names USING (x_header))"""


def with_calendar_columns(hourly: str) -> str:
    """Add the calendar columns in `ID_COLUMNS` to an hourly table."""
    return f"""(
    SELECT *, month(date)::INTEGER AS month, day(date)::INTEGER AS day_of_month, day AS day_of_year,
        CASE WHEN hour BETWEEN 0 AND 23 THEN date::TIMESTAMP + to_hours(hour) END AS dt
    FROM (SELECT *, {date_from_day_of_year()} AS date, (time // 100 - 1)::INTEGER AS hour FROM {hourly}))"""


def filtered_table(hourly: str) -> str:
    """Build the filtered hourly table, with NULL for sentinel and out-of-range values."""
    measures = join_terms(MEASURES, lambda name: f"{valid(name)} AS {name}")
    return f"(SELECT {ID_COLUMNS}, {measures} FROM {with_calendar_columns(hourly)})"


def daily_weather(filtered: str) -> str:
    """Aggregate a filtered table to unrounded daily statistics per station."""
    return f"""(
    SELECT * EXCLUDE (e, n), sqrt(e * e + n * n) AS vector_speed,
        degrees(atan2(e, n)) + CASE WHEN e < 0 THEN 360 ELSE 0 END AS vector_dir
    FROM (
        SELECT * REPLACE (if(abs(e) <= 1e-9, 0, e) AS e, if(abs(n) <= 1e-9, 0, n) AS n) FROM (
            SELECT sta, date, count(*) AS hours, max(maxw) AS max_gust, avg(airt) AS mean_temp,
                min(minair) AS min_temp, max(maxair) AS max_temp, coalesce(sum(ppt), 0) AS precip,
                avg(ms) AS mean_wind,
                avg(vms * sin(radians(dir))) AS e, avg(vms * cos(radians(dir))) AS n
            FROM {filtered} WHERE date IS NOT NULL GROUP BY sta, date)))"""


def wind_report(filtered: str) -> str:
    """Build the wind report for 2021-02-05 from a filtered table."""
    return f"""
    SELECT sta AS Station, date AS Date,
        {to_mph("max_gust")} AS Maximum_Daily_Wind_Speed_mph,
        {round_half_even("mean_temp", 1)} AS Mean_Temperature_C,
        {round_half_even("min_temp", 1)} AS Minimum_Temperature_C,
        {round_half_even("max_temp", 1)} AS Maximum_Temperature_C,
        {round_half_even("precip", 3)} AS Precipitation_mm,
        {to_mph("mean_wind")} AS Mean_Wind_Speed_mph,
        {to_mph("vector_speed")} AS Mean_Vectored_Wind_Speed_mph,
        {round_half_even("vector_dir", 2)} AS Mean_Vectored_Wind_Direction_mph
    FROM {daily_weather(filtered)} WHERE date BETWEEN '2021-01-29' AND '2021-02-04'"""


def peer_medians(measure: str) -> str:
    """Select readings with at least two peers at the same site and hour, with the peer median."""
    return f"""(
    WITH readings AS (
        SELECT sta, dt, site_id, {measure} FROM hourly_filtered JOIN stations USING (sta)
        WHERE {measure} IS NOT NULL)
    SELECT own.*, count(*) AS peers, median(peer.{measure}) AS peer_median
    FROM readings own JOIN readings peer
        ON own.site_id = peer.site_id AND own.dt = peer.dt AND own.sta <> peer.sta
    GROUP BY ALL HAVING count(*) >= 2)"""


KEY = "sta, year, day, time"
ID_COLUMNS = "sta, dt, date, year, month, day_of_month, day_of_year, hour"
SOURCE_ORDER = "file_name = 'met42.dat', file_name, downloaded_at, line_no"
IS_RAIN = f"coalesce({join_terms(FIELDS[5:])}) IS NULL"
VALID_KEY = join_terms(FIELDS[:4], lambda key: f"{key} NOT IN (-999, -888)", " AND ")
ON_THE_HOUR = "time % 100 = 0 AND time <> 0"
SECTOR = "((ceil(dir / 10 - 0.5)::INTEGER % 36 + 71) % 36 + 1) * 10"

LATEST_LINES = """(FROM logger_lines
    QUALIFY downloaded_at = max(downloaded_at) OVER (PARTITION BY file_name))"""
DISTINCT_HOURLY = "(SELECT DISTINCT * FROM hourly_raw)"
HOURLY_FOR_YEAR = "(SELECT DISTINCT * FROM hourly_raw WHERE year = 2021)"
VALID_TIMESTAMP_HOURLY = (
    f"(FROM {with_calendar_columns(DISTINCT_HOURLY)} WHERE dt IS NOT NULL)"
)
DATED_ROWS = "(FROM hourly_filtered WHERE dt IS NOT NULL)"
IS_OUT_OF_RANGE = "value NOT IN (-999, -888) AND (value < oor_min OR value > oor_max)"

WET_MINUTES = f"""(
    SELECT sta, minute_at, max(ppt) AS ppt FROM (
        SELECT *, ({date_from_day_of_year()})::TIMESTAMP + to_minutes(time // 100 * 60 + time % 100) minute_at
        FROM rain_raw WHERE time BETWEEN 0 AND 2400 AND time % 100 < 60 AND ppt > 0)
    WHERE sta IS NOT NULL AND minute_at IS NOT NULL GROUP BY ALL)"""
HOUR_OF_MINUTE = "date_trunc('hour', minute_at - INTERVAL 1 MINUTE)"
