"""Continuously maintained daily tables over the raw fact feeds (Structured Streaming)."""
