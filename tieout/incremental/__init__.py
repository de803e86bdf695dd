"""Incremental updates to stored results, avoiding a full-year recompute. Every step is safe to interrupt and retry."""
