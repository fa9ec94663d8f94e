"""Structured Streaming entry points of the load."""
