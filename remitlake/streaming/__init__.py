"""Structured Streaming jobs that consume the payment queue and incoming Bronze files."""
