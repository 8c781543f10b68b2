"""Structured Streaming jobs that serve and monitor predictions as their inputs arrive."""
