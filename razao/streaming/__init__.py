"""Structured Streaming jobs that keep file reports current."""
