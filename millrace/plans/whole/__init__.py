"""Pipelines that build, refresh or publish several tables in one run."""
