"""Schemas and readers for the order system's Parquet and CSV extracts."""
