"""Structured Streaming jobs over the indicator export."""
