"""Structured Streaming jobs for the financial close.

Postings can arrive months late and must still be counted, so no job uses a watermark. Per-key sums are kept
in Spark's state store. Line-level state could never be evicted from there, so it is kept in stored
tables instead, and each micro-batch looks up only the keys it contains.

Each job stores its checkpoint and tables in one folder, and resumes from there after a restart.
"""
