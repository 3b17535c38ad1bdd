"""Data sources and sinks: Parquet, CSV, stored tables and the weather service."""
