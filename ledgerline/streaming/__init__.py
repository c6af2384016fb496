"""Structured Streaming jobs: posting, daily and hourly sums, log ingest and monitors."""
