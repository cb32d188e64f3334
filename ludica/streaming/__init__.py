"""Structured Streaming ingestion of the crawled dumps."""
