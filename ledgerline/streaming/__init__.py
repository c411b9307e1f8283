"""Structured Streaming jobs: topic ingest, continuous flatten, monitors."""
