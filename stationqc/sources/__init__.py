"""Readers and writers for logger files, input tables, products and stored tables."""
