"""Structured Streaming jobs: alerts, audit-table loads, probes, ingestion."""
