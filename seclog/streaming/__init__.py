"""Structured Streaming jobs: continuous ingest of the six feed topics."""
