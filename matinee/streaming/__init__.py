"""Structured Streaming jobs that incrementally update a store from live feeds."""
