"""Readers and writers for Parquet, CSV, JDBC, versioned outputs and scratch tables."""
