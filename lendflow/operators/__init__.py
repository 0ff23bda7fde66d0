"""Reusable DataFrame operators: standardisation joins, delivery-ordered
upserts, integrity checks, two-level ranking and exact metrics."""
