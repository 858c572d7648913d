"""Composable transformations that take and return DataFrames."""
