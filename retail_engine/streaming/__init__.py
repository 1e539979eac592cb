"""Structured Streaming jobs: feed landing and continuously maintained event tables."""
