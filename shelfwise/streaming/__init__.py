"""Structured Streaming jobs over the hold feed."""
