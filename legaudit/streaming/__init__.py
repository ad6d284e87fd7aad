"""Structured Streaming jobs over the leg change feed."""
