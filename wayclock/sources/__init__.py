"""Readers and writers for raw input files, text exports and Parquet tables."""
