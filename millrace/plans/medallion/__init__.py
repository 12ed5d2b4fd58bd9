"""Batch and streaming medallion pipelines (bronze, silver and gold) for sales."""
