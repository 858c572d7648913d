"""DuckDB SQL reference queries for the `reports` jobs."""

from stationqc.plans import shared_sql as sql

WIND_REPORT = sql.wind_report("hourly_filtered")

GUST_ALERTS = f"""
SELECT *, max_gust_mph >= 45 AS is_windy,
    CASE WHEN max_gust_mph >= 45
            THEN 'IT WAS WINDY AT STATION ' || sta || '! There were gusts >= 45 mph.'
        WHEN max_gust_mph < 45 THEN 'No, it was a pretty nice day at Station ' || sta || '.'
    END AS message
FROM (
    SELECT sta, date, {sql.to_mph("max(maxw)")} AS max_gust_mph
    FROM hourly_filtered WHERE date = '2021-02-04' GROUP BY sta, date)
"""

WIND_FREQUENCY = f"""
SELECT sta, {sql.SECTOR} AS sector, greatest(ceil(vms), 1)::INTEGER AS speed_bin, count(*) AS hours
FROM hourly_filtered WHERE date = '2021-02-04' AND dir IS NOT NULL AND vms IS NOT NULL
GROUP BY ALL
"""

PRECIP_REPORT = """
SELECT sta, date, coalesce(sum(ppt), 0) AS precip_total_mm, count(ppt) AS no_hrly_records
FROM hourly_filtered WHERE year = 2021 AND month >= 2 AND date IS NOT NULL GROUP BY sta, date
"""

STATION_COVERAGE = """
SELECT sta, year, min(dt) AS min_date, max(dt) AS max_date, count(*) AS count
FROM hourly_filtered GROUP BY sta, year
"""
