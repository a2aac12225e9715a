"""Readers and writers: Parquet table folders, log files, count files, extracts, result tables."""
