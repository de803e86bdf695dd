"""Intercompany reconciliation. Both sides of a transaction must match before it can be eliminated."""
