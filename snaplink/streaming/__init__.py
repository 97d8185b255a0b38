"""Structured Streaming jobs over the topology change feed."""
