"""Structured Streaming pipelines and their per-group state functions."""
