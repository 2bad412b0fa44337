"""Structured Streaming jobs: audit, propagate, upsert and aggregate arriving rows."""
