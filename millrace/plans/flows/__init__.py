"""Streaming append pipelines for fan-in, fan-out, routing and deduplication."""
