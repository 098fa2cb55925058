"""Structured Streaming jobs that keep their results current as rows arrive."""
