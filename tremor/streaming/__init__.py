"""Structured Streaming jobs: incremental ingest, streaming enrichment, reply landing and a live report."""
