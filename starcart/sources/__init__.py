"""Readers and writers for CSV files, data lake layers, keyed tables and the SQL warehouse."""
