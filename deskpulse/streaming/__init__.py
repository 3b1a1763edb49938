"""Structured Streaming jobs: incremental message ingest, critical-ticket alerts
and continuously maintained daily volumes."""
