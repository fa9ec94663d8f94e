"""Composed jobs that write: warehouse layout, the load, dimension and calendar merges."""
