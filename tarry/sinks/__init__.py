"""Output sinks: Parquet tables with atomic multi-table commits, and key-value stores."""
