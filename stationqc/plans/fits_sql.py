"""DuckDB SQL equivalents of the `fits` plans that have a closed-form solution."""

from stationqc.plans import shared_sql as sql

SOLAR_GAIN_FIT = f"""
WITH training AS (
    SELECT sta, year(dt)::INTEGER AS year, sol, peer_median,
        sum(sol * peer_median) OVER w / sum(peer_median * peer_median) OVER w AS factor
    FROM {sql.peer_medians("sol")} WHERE round(peer_median, 6) >= 50
    WINDOW w AS (PARTITION BY sta, year(dt)))
SELECT sta, year, count(*) AS hours, any_value(factor) AS gain,
    sqrt(avg(pow(sol - factor * peer_median, 2))) AS rmse,
    any_value(factor * coalesce(solar, 1)) AS proposed_divisor
FROM training LEFT JOIN calibrations USING (sta) GROUP BY sta, year HAVING count(*) >= 24
"""

PEER_REGRESSION_FILL = f"""
WITH sited AS (SELECT sta, site_id, dt, airt FROM {sql.DATED_ROWS} JOIN stations USING (sta)),
pairs AS (
    SELECT own.sta, own.dt, peer.sta AS peer_sta, own.airt AS y, peer.airt AS x
    FROM sited own JOIN sited peer USING (site_id, dt)
    WHERE own.sta <> peer.sta AND peer.airt IS NOT NULL),
fitted AS (
    SELECT sta, peer_sta, count(*) AS shared_hours, corr(y, x) AS correlation,
        regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM pairs WHERE y IS NOT NULL GROUP BY sta, peer_sta
    HAVING count(*) >= 100 AND min(x) < max(x) AND min(y) < max(y) AND round(corr(y, x), 9) >= 0.7)
SELECT sta, dt, peer_sta, shared_hours, correlation, intercept + slope * x AS estimate
FROM pairs JOIN fitted USING (sta, peer_sta) WHERE y IS NULL
QUALIFY row_number() OVER (PARTITION BY sta, dt ORDER BY round(correlation, 9) DESC, peer_sta) = 1
"""
