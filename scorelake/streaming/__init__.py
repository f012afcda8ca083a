"""Structured Streaming: continuous, idempotent ingest of landed run and sample lines."""
