"""Data sources: tables, CSV files, message topics and replayed logs."""
