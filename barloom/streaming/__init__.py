"""Restartable Structured Streaming jobs that update tables as files land."""
