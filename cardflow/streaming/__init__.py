"""Structured Streaming jobs: ingest, upsert, running totals and edit application."""
