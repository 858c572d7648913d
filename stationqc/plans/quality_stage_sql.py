"""DuckDB SQL reference queries for the `quality_stage` jobs."""

from stationqc.plans import shared_sql as sql
from stationqc.schemas import MEASURES


def _with_sentinel(name: str) -> str:
    return f"if({name} = -888, -888, coalesce({sql.valid(name)}, -999)) AS {name}"


def _flag(name: str) -> str:
    return f"""CASE WHEN {name} IS NULL OR {name} = -999 THEN 'M' WHEN {name} = -888 THEN 'N'
        WHEN {sql.out_of_range(name)} THEN 'R' ELSE 'G' END AS {name}_flag"""


FILTERED_HOURLY_BUILD = f"FROM {sql.filtered_table(sql.HOURLY_FOR_YEAR)}"

FILTERED_SENTINEL_BUILD = f"""
SELECT {sql.ID_COLUMNS}, {sql.join_terms(MEASURES, _with_sentinel)} FROM {sql.with_calendar_columns(sql.HOURLY_FOR_YEAR)}
"""

ERROR_LOG = f"""
SELECT {sql.ID_COLUMNS}, variable, value,
    (value NOT IN (-999, -888))::INTEGER AS out_of_range_flag,
    (value <> -888)::INTEGER AS missing_flag,
    (value = -888)::INTEGER AS not_collected_flag
FROM {sql.cells(sql.with_calendar_columns(sql.HOURLY_FOR_YEAR), sql.ID_COLUMNS)} JOIN variable_ranges USING (variable)
WHERE value IN (-999, -888) OR value < oor_min OR value > oor_max
"""

FLAG_MATRIX = (
    f"SELECT {sql.KEY}, {sql.join_terms(MEASURES, _flag)} FROM {sql.DISTINCT_HOURLY}"
)

LONG_OBSERVATIONS = f"""
SELECT {sql.ID_COLUMNS}, variable, value, oor_max, oor_min
FROM {sql.cells("hourly_filtered", sql.ID_COLUMNS)} LEFT JOIN variable_ranges USING (variable)
"""
