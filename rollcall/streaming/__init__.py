"""Structured Streaming jobs over the subscription history."""
