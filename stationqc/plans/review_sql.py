"""DuckDB SQL reference queries for the `review` jobs."""

from stationqc.plans import sensors_sql
from stationqc.plans import shared_sql as sql
from stationqc.schemas import MEASURES

STATION_SERIES = f"""
SELECT sta, dt, row_number() OVER (PARTITION BY sta ORDER BY dt) AS position, bar AS value
FROM {sql.DATED_ROWS} WHERE sta <> 42
"""

PLOT_ENVELOPES = f"""
SELECT sta, variable, date_trunc('week', dt)::DATE AS week, count(*) AS readings,
    arg_min(value, dt) AS first_reading, arg_max(value, dt) AS last_reading,
    min(value) AS min_value, first(dt ORDER BY value, dt) AS min_dt,
    max(value) AS max_value, first(dt ORDER BY value DESC, dt) AS max_dt
FROM {sql.cells(sql.DATED_ROWS, "sta, dt")} WHERE value IS NOT NULL GROUP BY ALL
"""

APPLY_REVIEW_NOTES = f"""
SELECT c.sta, dt, c.variable, value, min(note_id) AS note_id, count(*) AS notes
FROM {sql.cells(sql.DATED_ROWS, "sta, dt")} c JOIN review_notes n
    ON n.sta = c.sta AND lower(trim(n.variable, ' ')) = c.variable
    AND from_dt <= dt AND (to_dt IS NULL OR dt <= to_dt)
WHERE value IS NOT NULL AND regexp_full_match(n.variable, '[ -~]*') GROUP BY ALL
"""

_HOUR_KEY = "sta, year, day_of_year, hour"
_SCREENED_COLUMN_TEMPLATE = "if(list_contains(removed, '{0}'), NULL, {0}) AS {0}"

SCREENED_HOURLY_BUILD = f"""
WITH by_time AS (
    SELECT sta, dt, variable, 'note' AS reason FROM ({APPLY_REVIEW_NOTES})
    UNION ALL SELECT sta, dt, 'airt', 'peer' FROM ({sensors_sql.PEER_CHECK})
    UNION ALL SELECT sta, dt, variable, 'spike' FROM ({sensors_sql.SPIKE_CHECK})
    UNION ALL
    SELECT sta, unnest(generate_series(start_dt, end_dt, INTERVAL 1 HOUR)), variable, 'stuck'
    FROM ({sensors_sql.STUCK_SENSORS})),
rejections AS (
    SELECT {_HOUR_KEY}, list(variable) AS removed, string_agg(variable || ':' || reason, ','
        ORDER BY list_position([{sql.join_terms(MEASURES, repr)}], variable), reason) AS rejected
    FROM (
        SELECT {_HOUR_KEY}, variable, reason FROM by_time JOIN hourly_filtered USING (sta, dt)
        UNION SELECT {_HOUR_KEY}, unnest([low_variable, high_variable]), 'order'
        FROM ({sensors_sql.CONSISTENCY_CHECKS}))
    GROUP BY {_HOUR_KEY})
SELECT {sql.ID_COLUMNS}, {sql.join_terms(MEASURES, _SCREENED_COLUMN_TEMPLATE.format)}, coalesce(rejected, '') AS rejected
FROM hourly_filtered LEFT JOIN rejections USING ({_HOUR_KEY})
"""
