"""Readers and ingest jobs: typed tables and raw CSV-style lines turned into records."""
