"""Structured Streaming jobs: incremental counts, top-k, dedup, scoring and date parsing."""
