"""Readers and writers: stored tables, feed responses, raw snapshots and layers."""
