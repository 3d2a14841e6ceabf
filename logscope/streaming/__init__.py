"""Structured Streaming jobs: file ingest, redelivery dedupe and signal refresh."""
