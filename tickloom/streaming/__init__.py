"""Structured Streaming jobs and helpers for replaying archived data through them."""
