"""Statistical and machine learning models for the hourly records."""
