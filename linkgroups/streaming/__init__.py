"""Structured Streaming jobs over the link feed."""
