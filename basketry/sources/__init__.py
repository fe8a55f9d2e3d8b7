"""Readers and writers: Parquet tables and the text formats of result files."""
