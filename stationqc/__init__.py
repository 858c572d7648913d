"""Cleaning, validation and aggregation of weather-station records with Spark."""

__version__ = "0.1.0"
