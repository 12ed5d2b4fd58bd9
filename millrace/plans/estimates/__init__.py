"""Approximate metrics computed from sketches or fitted models."""
