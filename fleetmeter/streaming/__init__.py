"""Structured Streaming jobs: topic and scrape ingestion, windows and stateful model scoring."""
