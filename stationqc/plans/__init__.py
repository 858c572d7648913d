"""Runnable jobs. Each reads its input tables from a data directory and returns its main result."""
