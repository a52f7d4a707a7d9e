"""Structured Streaming jobs over landed hits and the growing event log."""
