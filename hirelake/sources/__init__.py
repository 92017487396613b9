"""Readers: raw Parquet tables, the layered lake, CSV files and JDBC sources."""
