"""Structured Streaming jobs that keep stage tables current as pages and lines arrive."""
