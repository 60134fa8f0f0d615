"""Structured Streaming jobs: the change-record stream, streaming ingest, streaming answers."""
