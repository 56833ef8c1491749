"""Structured Streaming jobs that incrementally update tables as edits arrive."""
