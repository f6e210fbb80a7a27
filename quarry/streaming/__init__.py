"""Structured Streaming jobs: call capture from the trace stream, running
per-query statistics, and the login log's continuous upsert."""
