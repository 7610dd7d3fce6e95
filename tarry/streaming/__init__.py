"""Structured Streaming operators and the jobs built from them."""
