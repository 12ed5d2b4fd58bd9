"""Pipelines for sensor, click and sales event streams with duplicate and late-arriving records."""
