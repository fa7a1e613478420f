"""Ingestion of raw records, JSON files and CSV exports into the flat access log and inventory."""
