"""Ingest log lines from a landing folder of JSON files."""
