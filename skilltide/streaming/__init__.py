"""Structured Streaming jobs: bronze, weekly counts and gold kept current, and feed landing."""
