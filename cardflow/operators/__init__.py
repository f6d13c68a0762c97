"""Reusable DataFrame operators: joins, aggregates, ranking, binning and sketches."""
