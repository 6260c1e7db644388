"""Readers and writers: Parquet, CSV, JDBC, landed snapshots and SQL files."""
