"""DuckDB SQL reference queries for the `raw_stage` jobs."""

from stationqc.plans import shared_sql as sql

HOURLY_RAW_BUILD = f"FROM {sql.hourly_table('logger_lines')}"

MINUTE_RAIN_BUILD = f"""
SELECT DISTINCT {sql.KEY}, airt AS ppt FROM {sql.records()} WHERE year = 2021 AND {sql.IS_RAIN}
"""

SENTINEL_LOGS = f"FROM {sql.sentinel_log(sql.HOURLY_FOR_YEAR)}"

HEADERLESS_EXPORT = f"SELECT * EXCLUDE (bat, pan) FROM {sql.HOURLY_FOR_YEAR}"
