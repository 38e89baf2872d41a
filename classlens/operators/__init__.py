"""Reusable DataFrame operators: versions, as-of lookups, runs, counts."""
