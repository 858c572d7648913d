"""DuckDB SQL reference queries for the `sensors` jobs."""

from stationqc.plans import shared_sql as sql

SENSOR_HEALTH = f"""
SELECT sta, year, month, variable,
    count(*) FILTER (value IS NULL OR value = -999) AS missing,
    count(*) FILTER (value = -888) AS not_collected,
    count(*) FILTER ({sql.IS_OUT_OF_RANGE}) AS out_of_range,
    count(*) - missing - not_collected - out_of_range AS valid,
    valid / nullif(count(*) - not_collected, 0) AS valid_share,
    valid / (24 * day(last_day(min(date)))) AS completeness
FROM {sql.cells(sql.VALID_TIMESTAMP_HOURLY, sql.ID_COLUMNS)} JOIN variable_ranges USING (variable)
GROUP BY sta, year, month, variable
"""

STATION_GAPS = f"""
SELECT sta, earlier + INTERVAL 1 HOUR AS gap_start, dt - INTERVAL 1 HOUR AS gap_end,
    date_diff('hour', earlier, dt) - 1 AS missing_hours
FROM (SELECT sta, dt, lag(dt) OVER (PARTITION BY sta ORDER BY dt) AS earlier FROM {sql.DATED_ROWS})
WHERE date_diff('hour', earlier, dt) > 1
"""

SENSOR_OUTAGES = f"""
SELECT sta, variable, min(dt) AS start_dt, max(dt) AS end_dt, count(*) AS hours,
    max(last_reading) > max(dt) AS recovered
FROM (
    SELECT *, dt - to_hours(row_number() OVER (PARTITION BY sta, variable ORDER BY dt)) AS island
    FROM (
        SELECT *, max(if(value IS NULL, NULL, dt)) OVER (PARTITION BY sta, variable) last_reading
        FROM {sql.cells(sql.DATED_ROWS, "sta, dt")})
    WHERE value IS NULL AND last_reading IS NOT NULL)
GROUP BY sta, variable, island HAVING count(*) >= 3
"""

CONSISTENCY_CHECKS = """
FROM (
    SELECT sta, year, day_of_year, hour,
        unnest(['minair', 'airt', 'minw', 'ms', 'vms', 'minsol', 'sol']) AS low_variable,
        unnest(['airt', 'maxair', 'ms', 'maxw', 'ms', 'sol', 'maxsol']) AS high_variable,
        unnest([minair, airt, minw, ms, vms, minsol, sol]) AS low_value,
        unnest([airt, maxair, ms, maxw, ms, sol, maxsol]) AS high_value
    FROM hourly_filtered
) WHERE low_value > high_value
"""

STUCK_SENSORS = f"""
SELECT sta, variable, min(dt) AS start_dt, max(dt) AS end_dt, count(*) AS hours, value
FROM (
    SELECT *,
        dt - to_hours(row_number() OVER (PARTITION BY sta, variable, value ORDER BY dt)) AS island
    FROM {sql.cells(sql.DATED_ROWS, "sta, dt", ("airt", "rh", "ms", "dir", "bar"))}
    WHERE value IS NOT NULL)
GROUP BY sta, variable, value, island HAVING count(*) >= 6
"""

SPIKE_CHECK = f"""
WITH readings AS (
    FROM {sql.cells(sql.DATED_ROWS, "sta, dt", ("airt", "rh", "bar"))} WHERE value IS NOT NULL),
neighbours AS (
    SELECT sta, variable, dt + to_hours(unnest([-3, -2, -1, 1, 2, 3])) AS dt, value AS other
    FROM readings)
SELECT sta, dt, variable, value, median(other) AS local_median,
    round(value - median(other), 6) AS deviation
FROM readings JOIN neighbours USING (sta, variable, dt)
GROUP BY sta, dt, variable, value
HAVING count(*) >= 4
    AND abs(deviation) > CASE variable WHEN 'airt' THEN 8 WHEN 'rh' THEN 30 ELSE 10 END
"""

PEER_CHECK = f"""
SELECT *, round(airt - peer_median, 6) AS deviation FROM {sql.peer_medians("airt")}
WHERE abs(round(airt - peer_median, 6)) > 5
"""

BATTERY_WATCH = """
SELECT sta, count(*) AS days, arg_max(low, day) AS last_low, round(regr_slope(low, day), 9) slope,
    regr_intercept(low, day) + 14 * regr_slope(low, day) AS projected,
    last_low < 11.5 OR round(projected, 6) < 11.5 AS needs_visit
FROM (
    SELECT sta, date - DATE '2021-01-29' AS day, min(bat) AS low FROM hourly_filtered
    WHERE date BETWEEN '2021-01-29' AND '2021-02-04' AND bat > 0 AND bat < 20 GROUP BY ALL)
GROUP BY sta HAVING count(*) >= 3
"""

RAIN_RECONCILIATION = f"""
WITH by_minute AS (
    SELECT sta, {sql.HOUR_OF_MINUTE} AS dt, sum(ppt) / coalesce(any_value(rain), 1) AS summed
    FROM {sql.WET_MINUTES} LEFT JOIN calibrations USING (sta) GROUP BY ALL),
by_hour AS (SELECT sta, dt, {sql.valid("ppt")} AS hourly_mm FROM {sql.VALID_TIMESTAMP_HOURLY})
SELECT sta, dt, coalesce(summed, 0) AS minute_mm, hourly_mm,
    CASE WHEN hourly_mm IS NULL THEN 'no_hourly' WHEN summed IS NULL THEN 'no_minutes'
        WHEN round(abs(summed - hourly_mm), 9) <= 0.01 THEN 'match' ELSE 'mismatch' END AS status
FROM by_minute FULL JOIN by_hour USING (sta, dt) WHERE summed > 0 OR hourly_mm > 0
"""

GAP_INTERPOLATION = f"""
SELECT sta, dt + to_hours(step) AS dt, variable, value + (later - value) * step / span AS value,
    (span - 1)::INTEGER AS gap_hours
FROM (
    SELECT *, unnest(range(1, span)) AS step FROM (
        SELECT *, lead(value) OVER w AS later, date_diff('hour', dt, lead(dt) OVER w) AS span
        FROM {sql.cells(sql.DATED_ROWS, "sta, dt", ("airt", "rh", "vp", "cm10", "bar"))}
        WHERE value IS NOT NULL WINDOW w AS (PARTITION BY sta, variable ORDER BY dt))
    WHERE span BETWEEN 2 AND 4)
"""
