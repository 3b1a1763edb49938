"""Scans, sources and sinks: the table bundle, CSV ingest and export, table loads."""
