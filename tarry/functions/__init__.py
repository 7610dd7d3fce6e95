"""Column expressions for time arithmetic, gaps, JSON, timestamp parsing and key-value entries."""
