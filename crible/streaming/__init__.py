"""Structured Streaming jobs: the article consumer, the feed collector, running counts."""
