"""Structured Streaming jobs over landed annotation lines."""
