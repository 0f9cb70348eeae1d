"""Readers and writers: Parquet folders, CSV files, JSON documents, JDBC tables and reports."""
