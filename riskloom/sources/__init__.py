"""I/O for Parquet tables, CSV files, snapshots and shared scratch storage."""
