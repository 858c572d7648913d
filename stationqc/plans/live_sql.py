"""DuckDB SQL equivalents of the `live` tables after the final batch."""

from stationqc.plans import shared_sql as sql
from stationqc.schemas import FIELD_LABELS, FIELDS, MEASURES

STREAM_INGEST = f"""
SELECT file_name, downloaded_at, line_no,
    {sql.join_terms(FIELDS, lambda name: name + " AS " + FIELD_LABELS[name])}
FROM {sql.records()}
"""

STREAM_REFRESH = f"FROM {sql.filtered_table(sql.hourly_table(sql.LATEST_LINES))}"

STREAM_LATEST_RECORDS = f"""
SELECT {sql.KEY}, file_name, downloaded_at, line_no, {sql.join_terms(MEASURES)}
FROM {sql.records()} WHERE NOT {sql.IS_RAIN} AND {sql.VALID_KEY} AND {sql.ON_THE_HOUR}
QUALIFY 1 = row_number() OVER (
    PARTITION BY {sql.KEY} ORDER BY downloaded_at DESC, file_name, line_no)
"""

STREAM_DAILY_TOTALS = f"""
SELECT sta, date, count(*) AS hours, coalesce(sum(ppt), 0) AS precip_total_mm,
    count(ppt) AS no_hrly_records, avg(airt) AS mean_temp, min(minair) AS min_temp,
    max(maxair) AS max_temp
FROM {sql.filtered_table(sql.DISTINCT_HOURLY)} WHERE dt IS NOT NULL GROUP BY sta, date
"""

STREAM_RANGE_MONITOR = f"""
SELECT site_id, date, variable, count(*) AS cells, count(DISTINCT sta) AS station_count,
    min(value) AS min_value, max(value) AS max_value
FROM {sql.cells(sql.VALID_TIMESTAMP_HOURLY, "sta, date")}
    JOIN variable_ranges USING (variable) LEFT JOIN stations USING (sta)
WHERE {sql.IS_OUT_OF_RANGE} GROUP BY ALL
"""

STREAM_GUST_ALERTS = f"""
SELECT sta, dt::DATE AS date, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS windy_hours,
    max({sql.to_mph("maxw")}) AS peak_mph
FROM {sql.DATED_ROWS} WHERE {sql.to_mph("maxw")} >= 45 GROUP BY sta, dt::DATE
"""

STREAM_STATION_STATUS = """
SELECT sta, last_dt, last_airt, last_bat,
    date_diff('hour', last_dt, TIMESTAMP '2021-02-05 06:00:00') - 1 AS silent_hours,
    CASE WHEN last_dt IS NULL THEN 'never' WHEN silent_hours >= 24 THEN 'silent' ELSE 'live' END
        AS status
FROM stations LEFT JOIN (
    SELECT sta, max(dt) AS last_dt, arg_max(airt, dt) AS last_airt, arg_max(bat, dt) AS last_bat
    FROM hourly_filtered WHERE dt < '2021-02-05 06:00:00' GROUP BY sta) USING (sta)
"""

STREAM_RAIN_WINDOWS = f"""
SELECT sta, window_start, window_start + INTERVAL 1 HOUR AS window_end,
    round(sum(ppt), 6) AS total_mm, count(*) AS wet_minutes
FROM (
    SELECT *, minute_at - to_minutes(minute(minute_at) % 15 + unnest([0, 15, 30, 45])) window_start
    FROM {sql.WET_MINUTES})
GROUP BY sta, window_start HAVING total_mm >= 2.5
"""

STREAM_RAIN_CONTEXT = f"""
SELECT m.sta, minute_at, m.ppt, h.sta IS NOT NULL AS has_record, airt, maxw, airt <= 0 AS freezing
FROM {sql.WET_MINUTES} m LEFT JOIN {sql.filtered_table(sql.DISTINCT_HOURLY)} h
    ON h.sta = m.sta AND h.dt = {sql.HOUR_OF_MINUTE}
"""
