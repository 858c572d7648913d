"""DuckDB SQL reference query for the only `profiles` job with an exact result."""

from stationqc.plans import shared_sql as sql

FREQUENT_FAULT_CODES = f"""
SELECT variable, value, (sum(count(*)) OVER (PARTITION BY variable))::BIGINT AS faulty_cells,
    count(*) AS estimated_count
FROM {sql.cells("hourly_raw", "sta")} JOIN variable_ranges USING (variable)
WHERE {sql.IS_OUT_OF_RANGE} GROUP BY variable, value QUALIFY estimated_count * 20 >= faulty_cells
"""
