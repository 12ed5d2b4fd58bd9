"""Materialized views, refreshed incrementally where possible and fully recomputed otherwise."""
