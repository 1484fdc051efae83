"""Structured Streaming jobs: continuous landing, upsert, daily totals, comment counts."""
