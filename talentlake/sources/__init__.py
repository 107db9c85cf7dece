"""Readers: source tables, staged snapshots, catalog tables and JDBC."""
