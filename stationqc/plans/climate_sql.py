"""DuckDB SQL equivalents of the `climate` plans."""

from stationqc.plans import shared_sql as sql

DAILY_WEATHER = f"FROM {sql.daily_weather('hourly_filtered')}"

CLIMATE_SUMMARY = f"""
SELECT sta, year, month, count(*) AS days, count(*) FILTER (complete) AS complete_days,
    avg(mean) FILTER (complete) AS mean_temp, avg(low) FILTER (complete) AS mean_low,
    avg(high) FILTER (complete) AS mean_high, coalesce(sum(rain), 0) AS precip_mm,
    count(*) FILTER (gust >= 45) AS windy_days
FROM (
    SELECT sta, year(date)::INTEGER AS year, month(date)::INTEGER AS month,
        count(airt) >= 20 AS complete, avg(airt) AS mean, min(airt) AS low, max(airt) AS high,
        sum(ppt) AS rain, {sql.to_mph("max(maxw)")} AS gust
    FROM hourly_filtered WHERE date IS NOT NULL GROUP BY sta, date)
GROUP BY sta, year, ROLLUP (month)
"""

DIURNAL_CYCLE = f"""
SELECT sta, variable, month(dt)::INTEGER AS month, hour(dt)::INTEGER AS hour, count(*) AS readings,
    avg(value) AS mean_value, stddev_samp(value) AS sd_value
FROM {sql.cells(sql.DATED_ROWS, "sta, dt", ("airt", "rh", "ms", "sol"))}
WHERE value IS NOT NULL GROUP BY ALL
"""

STATION_EXTREMES = """
SELECT sta, kind, (row_number() OVER (
        PARTITION BY sta, kind ORDER BY if(kind = 'coldest', value, -value), date))::INTEGER place,
    date, value
FROM (
    SELECT sta, date, unnest(['hottest', 'coldest', 'windiest', 'wettest']) AS kind,
        unnest([high, low, gust, if(rain > 0, rain, NULL)]) AS value
    FROM (
        SELECT sta, date, max(maxair) AS high, min(minair) AS low, max(maxw) AS gust,
            round(sum(ppt), 6) AS rain
        FROM hourly_filtered WHERE date IS NOT NULL GROUP BY sta, date))
WHERE value IS NOT NULL QUALIFY place <= 3
"""

WIND_ROSE = f"""
WITH sectors AS (
    SELECT sta, if(vms = 0, 0, {sql.SECTOR}) AS sector, count(*) AS hours,
        avg(vms) AS mean_speed, max(vms) AS max_speed
    FROM hourly_filtered WHERE dir IS NOT NULL AND vms IS NOT NULL GROUP BY ALL)
SELECT sta, sector, hours, hours / sum(hours) OVER (PARTITION BY sta) AS share, mean_speed,
    max_speed,
    sector > 0 AND NOT EXISTS (
        FROM sectors o WHERE o.sta = s.sta AND o.sector > 0
            AND (o.hours > s.hours OR o.hours = s.hours AND o.sector < s.sector)) AS prevailing
FROM sectors s
"""

SITE_WIND_STORMS = f"""
WITH windy AS (
    SELECT site_id, sta, dt, maxw,
        dt > lag(dt) OVER (PARTITION BY site_id ORDER BY dt, sta) + INTERVAL 3 HOUR AS opens
    FROM {sql.DATED_ROWS} JOIN stations USING (sta)
    WHERE site_id IS NOT NULL AND {sql.to_mph("maxw")} >= 45)
SELECT site_id, min(dt) AS start_dt, max(dt) AS end_dt, count(*) AS station_hours,
    count(DISTINCT sta) AS station_count, {sql.to_mph("max(maxw)")} AS peak_mph,
    first(sta ORDER BY maxw DESC, dt, sta) AS peak_sta,
    first(dt ORDER BY maxw DESC, dt, sta) AS peak_dt
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY site_id ORDER BY dt, sta) AS storm
    FROM windy)
GROUP BY site_id, storm
"""

ROLLING_PRECIP = """
WITH days AS (
    SELECT sta, date, sum(ppt) AS mm, count(ppt) AS readings
    FROM hourly_filtered WHERE date IS NOT NULL GROUP BY sta, date),
calendar AS (
    SELECT sta, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM days GROUP BY sta)
SELECT sta, date, round(coalesce(mm, 0), 6) AS day_mm,
    round(coalesce(sum(mm) OVER last_week, 0), 6) AS previous_week_mm,
    coalesce(sum(readings) OVER last_week, 0)::BIGINT AS previous_week_readings,
    round(coalesce(sum(mm) OVER (PARTITION BY sta, last_day(date) ORDER BY date), 0), 6) month_mm,
    round(coalesce(sum(mm) OVER (PARTITION BY sta, year(date) ORDER BY date), 0), 6) AS year_mm
FROM calendar LEFT JOIN days USING (sta, date)
WINDOW last_week AS (PARTITION BY sta ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
"""

DRY_SPELLS = """
WITH days AS (
    SELECT sta, date, count(*) FILTER (ppt > 0) > 0 AS wet, count(ppt) AS readings
    FROM hourly_filtered WHERE date IS NOT NULL GROUP BY sta, date),
spells AS (
    SELECT sta, min(date) AS start_date, max(date) AS end_date, count(*) AS days
    FROM (
        SELECT *, date - (row_number() OVER (PARTITION BY sta ORDER BY date))::INTEGER AS island
        FROM days WHERE NOT wet AND readings >= 20)
    GROUP BY sta, island HAVING count(*) >= 3)
SELECT *, EXISTS (FROM days d WHERE d.sta = s.sta AND d.date = end_date + 1 AND wet) ended_by_rain
FROM spells s
"""

RAIN_EVENTS = f"""
WITH wet AS (
    SELECT sta, minute_at, ppt / coalesce(rain, 1) AS mm,
        date_diff('minute', lag(minute_at) OVER (PARTITION BY sta ORDER BY minute_at), minute_at)
            AS pause
    FROM {sql.WET_MINUTES} LEFT JOIN calibrations USING (sta))
SELECT sta, min(minute_at) AS start_at, max(minute_at) AS end_at, count(*) AS wet_minutes,
    sum(mm) AS total_mm, max(mm) AS peak_minute_mm,
    max(pause) FILTER (pause > 360) AS minutes_since_previous
FROM (
    SELECT *, count(*) FILTER (pause > 360) OVER (PARTITION BY sta ORDER BY minute_at) AS storm
    FROM wet)
GROUP BY sta, storm
"""

RAIN_PEAK_INTENSITY = f"""
WITH wet AS {sql.WET_MINUTES},
stretches AS (
    SELECT t.sta, t.minute_at, duration_min, round(sum(w.ppt), 6) AS depth
    FROM (SELECT *, unnest([5, 15, 30, 60]) AS duration_min FROM wet) t JOIN wet w
        ON w.sta = t.sta AND w.minute_at <= t.minute_at
        AND w.minute_at > t.minute_at - to_minutes(duration_min)
    GROUP BY ALL)
SELECT sta, year(minute_at)::INTEGER AS year, duration_min, max(depth) AS depth_mm,
    first(minute_at ORDER BY depth DESC, minute_at) AS end_at,
    max(depth) * 60 / duration_min AS mm_per_hour
FROM stretches GROUP BY sta, year(minute_at), duration_min
"""
