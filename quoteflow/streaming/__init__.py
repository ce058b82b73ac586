"""Structured Streaming jobs that keep tables current as raw loads arrive."""
