"""Readers of the raw inputs: Parquet tables, landed CSV log files and JSON documents."""
