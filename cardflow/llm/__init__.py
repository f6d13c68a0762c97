"""Operators for preparing text corpora: filtering, deduplication, extraction, formatting and mixing."""
