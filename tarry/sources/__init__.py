"""Data sources: Parquet tables, message logs and table replays."""
