"""Structured Streaming jobs over a message topic: drain, classify, and keep running counts."""
