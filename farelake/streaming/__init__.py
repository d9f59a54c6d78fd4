"""Structured Streaming jobs for the purchase feed."""
