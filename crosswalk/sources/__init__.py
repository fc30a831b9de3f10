"""Readers and writers: Parquet tables, delimited files, paged JSON, JDBC and snapshots."""
