"""Data sinks: CSV exports, Parquet tables and databases."""
