"""Readers and writers for CSV, Parquet, published snapshots, relational databases and scratch storage."""
