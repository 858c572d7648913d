"""DuckDB SQL equivalents of the `audits` plans."""

from stationqc.plans import shared_sql as sql
from stationqc.schemas import FIELDS, MEASURES

_RECORD_KINDS_CTE = f"""
WITH parsed AS MATERIALIZED {sql.records()},
kinds AS MATERIALIZED (
    SELECT *, {sql.IS_RAIN} AS is_rain, {sql.is_hourly("parsed")} AS is_hourly
    FROM (
        FROM parsed QUALIFY row_number() OVER (
            PARTITION BY {sql.join_terms(FIELDS)} ORDER BY {sql.SOURCE_ORDER}) = 1) r)
"""

DUPLICATE_AUDIT = f"""{_RECORD_KINDS_CTE}
SELECT *, rows_before - rows_after AS duplicates_removed
FROM (SELECT (SELECT count(*) FROM parsed) AS rows_before, count(*) AS rows_after FROM kinds)
"""

COUNTS_BY_YEAR = f"""{_RECORD_KINDS_CTE}
SELECT year, count(*) AS records, count(*) FILTER (is_rain) AS rain_records,
    count(*) FILTER (is_hourly) AS hourly_records
FROM kinds GROUP BY year
"""

COUNTS_BY_STATION = f"""{_RECORD_KINDS_CTE}
SELECT sta, count(*) AS records, count(*) FILTER (is_hourly) AS hourly_records
FROM kinds WHERE year = 2021 GROUP BY sta
"""

COUNTS_BY_TIME = f"""{_RECORD_KINDS_CTE}
SELECT time, count(*) AS rows_before, count(*) FILTER ({sql.ON_THE_HOUR}) AS rows_after
FROM (SELECT DISTINCT {sql.KEY} FROM kinds WHERE year = 2021 AND is_hourly AND {sql.VALID_KEY})
GROUP BY time
"""

SPLIT_RECONCILIATION = f"""{_RECORD_KINDS_CTE}
SELECT count(*) AS total_rows, count(*) FILTER (is_rain) AS rain_rows,
    count(*) FILTER (is_hourly) AS hourly_rows, total_rows - rain_rows - hourly_rows AS lost_rows,
    if(lost_rows = 0, 'Yes', 'No') AS rows_equal
FROM kinds WHERE year = 2021
"""

STAGE_ROW_COUNTS = f"""{_RECORD_KINDS_CTE},
keyed AS (SELECT {sql.KEY} FROM kinds WHERE year = 2021 AND is_hourly AND {sql.VALID_KEY})
SELECT 1 AS step, 'read' AS stage, count(*) AS row_count FROM parsed
UNION ALL SELECT 2, 'deduplicated', count(*) FROM kinds
UNION ALL SELECT 3, 'in_year', count(*) FROM kinds WHERE year = 2021
UNION ALL SELECT 4, 'hourly', count(*) FROM kinds WHERE year = 2021 AND is_hourly
UNION ALL SELECT 5, 'valid_key', count(*) FROM keyed
UNION ALL SELECT 6, 'one_per_key', count(*) FROM (SELECT DISTINCT * FROM keyed)
UNION ALL SELECT 7, 'on_the_hour', count(*) FROM (SELECT DISTINCT * FROM keyed)
    WHERE {sql.ON_THE_HOUR}
"""

RECORD_PREVIEW = f"""{_RECORD_KINDS_CTE}
SELECT kind,
    (row_number() OVER (PARTITION BY kind ORDER BY {sql.SOURCE_ORDER}))::INTEGER AS position,
    file_name, downloaded_at, line_no, line
FROM (
    SELECT 'all' AS kind, * FROM parsed
    UNION ALL BY NAME
    SELECT if(is_rain, 'rain', 'hourly') AS kind, * FROM kinds
    WHERE year = 2021 AND (is_rain OR is_hourly))
QUALIFY position <= 6
"""

COLUMN_PROFILE = f"""
WITH stored AS {sql.cells(sql.DISTINCT_HOURLY, "sta")},
staged AS (
    SELECT 'raw' AS stage, variable, value, sta FROM stored
    UNION ALL
    SELECT 'filtered', variable,
        if(value IN (-999, -888) OR value < oor_min OR value > oor_max, NULL, value), sta
    FROM stored LEFT JOIN variable_ranges USING (variable)),
wanted AS (
    SELECT stage, unnest([{sql.join_terms(MEASURES, repr)}]) AS variable
    FROM (VALUES ('raw'), ('filtered')) stages(stage))
SELECT stage, variable, count(sta) - count(value) AS null_count, count(value) AS value_count,
    min(value) AS min_value, quantile_cont(value, 0.25) AS q1, median(value) AS median_value,
    avg(value) AS mean_value, quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM wanted LEFT JOIN staged USING (stage, variable) GROUP BY stage, variable
"""

RECORD_PROFILE = f"""{_RECORD_KINDS_CTE},
staged AS (
    SELECT stage, unnest(range(1, 29)) AS place,
        unnest([{sql.join_terms(FIELDS, "{}::DOUBLE".format)}]) AS value
    FROM (
        SELECT 'all' AS stage, * FROM parsed
        UNION ALL BY NAME SELECT 'year' AS stage, * FROM kinds WHERE year = 2021
        UNION ALL BY NAME SELECT 'rain' AS stage, * FROM kinds WHERE year = 2021 AND is_rain
        UNION ALL BY NAME SELECT 'hourly' AS stage, * FROM kinds WHERE year = 2021 AND is_hourly)),
wanted AS (
    SELECT stage, unnest(range(1, if(stage = 'rain', 6, 29))) AS place
    FROM (VALUES ('all'), ('year'), ('rain'), ('hourly')) stages(stage))
SELECT wanted.stage, 'X' || wanted.place AS field, count(staged.place) - count(value) AS null_count,
    count(value) AS value_count, min(value) AS min_value, quantile_cont(value, 0.25) AS q1,
    median(value) AS median_value, avg(value) AS mean_value, quantile_cont(value, 0.75) AS q3,
    max(value) AS max_value
FROM wanted LEFT JOIN staged USING (stage, place) GROUP BY wanted.stage, wanted.place
"""

STATION_PRESSURE_STATS = """
SELECT sta, year, min(bar) AS bar_min, max(bar) AS bar_max, median(bar) AS bar_median,
    avg(bar) AS bar_mean
FROM hourly_filtered GROUP BY sta, year
"""
