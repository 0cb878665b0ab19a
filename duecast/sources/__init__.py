"""Data sources and sinks: Parquet tables, CSV exports, a relational database and shared storage."""
