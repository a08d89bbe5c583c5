"""Readers and writers: Parquet tables, landed JSON, CSV, JDBC and the REST source."""
