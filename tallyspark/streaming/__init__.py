"""Spool-directory ingestion and streaming aggregations over dropped log files."""
