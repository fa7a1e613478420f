"""Readers and writers for tables, raw files and incremental batch tables."""
