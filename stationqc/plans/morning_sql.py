"""DuckDB SQL reference queries for the `morning` jobs."""

from stationqc.plans import audits_sql, quality_stage_sql
from stationqc.plans import shared_sql as sql

DAILY_RUN = sql.wind_report(sql.filtered_table(sql.hourly_table(sql.LATEST_LINES)))

DAILY_RUN_RESUME = f"""
WITH hourly AS MATERIALIZED {sql.hourly_table(sql.LATEST_LINES)}
SELECT product, sta, count(*) AS row_count FROM (
    SELECT unnest(['hourly_raw', 'hourly_raw_no_header', 'hourly_filtered',
        'hourly_filtered_neg999888']) AS product, sta FROM hourly
    UNION ALL
    SELECT if(value = -999, 'hourly_raw_neg999_log', 'hourly_raw_neg888_log'), sta
    FROM {sql.cells("hourly", "sta")} WHERE value IN (-999, -888)
    UNION ALL
    SELECT 'rain_raw', sta FROM (
        SELECT DISTINCT {sql.KEY}, airt FROM {sql.records(sql.LATEST_LINES)}
        WHERE year = 2021 AND {sql.IS_RAIN})
) GROUP BY ALL
"""

# Reuse the audit queries on the latest downloads and the hourly table built from them.
DAILY_RUN_AUDIT = f"""
WITH newest AS MATERIALIZED {sql.LATEST_LINES}
FROM (
    WITH logger_lines AS (FROM newest),
    hourly_raw AS MATERIALIZED {sql.hourly_table("newest")},
    stations AS MATERIALIZED ({audits_sql.COUNTS_BY_STATION})
    SELECT 'stage' AS section, stage AS item, row_count FROM ({audits_sql.STAGE_ROW_COUNTS})
    UNION ALL SELECT 'duplicates', 'duplicates_removed', duplicates_removed
        FROM ({audits_sql.DUPLICATE_AUDIT})
    UNION ALL SELECT 'split', unnest(['total_rows', 'rain_rows', 'hourly_rows', 'lost_rows']),
        unnest([total_rows, rain_rows, hourly_rows, lost_rows])
        FROM ({audits_sql.SPLIT_RECONCILIATION})
    UNION ALL SELECT 'flags', unnest(['out_of_range', 'missing', 'not_collected']),
        unnest([count(*) FILTER (value NOT IN (-999, -888)), count(*) FILTER (value = -999),
            count(*) FILTER (value = -888)])
        FROM ({quality_stage_sql.ERROR_LOG})
    UNION ALL SELECT 'year', coalesce(year::VARCHAR, 'NA'), records
        FROM ({audits_sql.COUNTS_BY_YEAR})
    UNION ALL SELECT 'station', coalesce(sta::VARCHAR, 'NA'), records FROM stations
    UNION ALL SELECT 'station_hourly', coalesce(sta::VARCHAR, 'NA'), hourly_records FROM stations
    UNION ALL SELECT 'time', time::VARCHAR, rows_before FROM ({audits_sql.COUNTS_BY_TIME}))
"""
