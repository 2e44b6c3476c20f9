"""Structured Streaming jobs: the metric stream and the ingest stream."""
