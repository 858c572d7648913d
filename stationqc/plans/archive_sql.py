"""DuckDB SQL equivalents of the jobs in `archive`."""

from stationqc.config import SENSOR_BY_MEASURE
from stationqc.plans import shared_sql as sql
from stationqc.schemas import MEASURES


def _calibrated_reading(name: str) -> str:
    divisor = f"coalesce({SENSOR_BY_MEASURE.get(name, 'NULL')}, 1)"
    return f"coalesce(if({name} IN (-999, -888), {name}, {name} / {divisor}), -999) AS {name}"


def _near_sentinel(value: str) -> str:
    return f"(abs({value} + 999) <= 1e-6 OR abs({value} + 888) <= 1e-6)"


def _recalibrated(name: str) -> str:
    sensor = SENSOR_BY_MEASURE[name]
    raw_value = f"{name} * coalesce(c.{sensor}, 1)"
    skip_condition = f"{sensor}_recal_id IS NULL OR {_near_sentinel(name)} OR {_near_sentinel(raw_value)}"
    divisor = f"(SELECT divisor FROM recalibrations WHERE recal_id = {sensor}_recal_id)"
    return f"if({skip_condition}, {name}, {raw_value} / {divisor}) AS {name}"


def _effective_recal_id(sensor: str) -> str:
    return f"""(SELECT recal_id FROM recalibrations e
        WHERE e.sta = h.sta AND sensor = '{sensor}' AND divisor > 0 AND valid_from <= h.date
        ORDER BY valid_from DESC, recal_id DESC LIMIT 1) AS {sensor}_recal_id"""


REFRESH_YEAR = f"""
FROM hourly_filtered WHERE year <> 2021
UNION ALL FROM {sql.filtered_table(sql.hourly_table(sql.LATEST_LINES))}
"""

LOSSLESS_BACKFILL = f"""
SELECT {sql.KEY}, {sql.join_terms(MEASURES, _calibrated_reading)}
FROM (
    FROM {sql.records()} WHERE NOT {sql.IS_RAIN} AND {sql.VALID_KEY} AND {sql.ON_THE_HOUR}
    QUALIFY row_number() OVER (PARTITION BY {sql.KEY} ORDER BY {sql.SOURCE_ORDER}) = 1
) LEFT JOIN calibrations USING (sta)
"""

_LATEST_LINES_PREVIOUS_DAY = """(FROM logger_lines WHERE downloaded_at <= '2021-02-04 06:00:00'
    QUALIFY downloaded_at = max(downloaded_at) OVER (PARTITION BY file_name))"""
HOURLY_AS_OF = f"FROM {sql.hourly_table(_LATEST_LINES_PREVIOUS_DAY, of_years='true')}"

HOURLY_UPSERT = f"""
WITH batch AS MATERIALIZED {sql.hourly_table(sql.LATEST_LINES)}
SELECT *, 'kept' AS action FROM {sql.DISTINCT_HOURLY} ANTI JOIN batch USING ({sql.KEY})
UNION ALL SELECT *, 'replaced' FROM batch SEMI JOIN hourly_raw USING ({sql.KEY})
UNION ALL SELECT *, 'inserted' FROM batch ANTI JOIN hourly_raw USING ({sql.KEY})
"""

MINUTE_RAIN_MERGE = f"""
SELECT DISTINCT *, false AS is_new FROM rain_raw
UNION ALL
SELECT {sql.KEY}, airt, true FROM {sql.records()} ANTI JOIN rain_raw USING ({sql.KEY})
WHERE {sql.IS_RAIN} AND sta IS NOT NULL AND year IS NOT NULL AND day IS NOT NULL
    AND time IS NOT NULL AND airt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {sql.KEY} ORDER BY downloaded_at DESC, airt DESC) = 1
"""

RECALIBRATE_ARCHIVE = f"""
SELECT {sql.KEY}, {sql.join_terms(SENSOR_BY_MEASURE, _recalibrated)}, solar_recal_id, rain_recal_id
FROM (
    SELECT *, {_effective_recal_id("solar")}, {_effective_recal_id("rain")}
    FROM {sql.with_calendar_columns(sql.DISTINCT_HOURLY)} h
) LEFT JOIN calibrations c USING (sta)
"""

SENTINEL_REPAIR = f"""
SELECT {sql.KEY}, variable, value AS stored_value, round(logged) AS sentinel
FROM (
    SELECT *, value * if(variable = 'ppt', rain, solar) AS logged
    FROM {sql.cells(sql.DISTINCT_HOURLY, sql.KEY, SENSOR_BY_MEASURE)} JOIN calibrations USING (sta))
WHERE value NOT IN (-999, -888) AND {_near_sentinel("logged")}
"""
