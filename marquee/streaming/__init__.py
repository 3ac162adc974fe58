"""Structured Streaming jobs over the catalog's change feed."""
