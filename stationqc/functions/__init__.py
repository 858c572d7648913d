"""Column expressions for numeric parsing, timestamps, data quality checks and wind."""
