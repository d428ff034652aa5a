"""Data I/O: declared schemas, Parquet and CSV exports, restartable outputs and scratch storage."""
