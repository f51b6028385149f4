"""Reusable DataFrame operators: deduplication, trends, top-k, sketches, graphs."""
