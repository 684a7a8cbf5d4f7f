"""Structured Streaming jobs over project extractions arriving as parquet files."""
