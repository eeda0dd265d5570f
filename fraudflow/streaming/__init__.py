"""Structured Streaming jobs: the ingest job with its three sinks, the feature publisher, the
scoring loop and streaming monitors; plus the idempotent tables they write."""
