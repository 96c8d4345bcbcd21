"""Scans of line files, delimited files, parquet tables and JDBC; text sinks."""
