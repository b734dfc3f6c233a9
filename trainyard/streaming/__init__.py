"""Structured Streaming jobs that keep staged files, queues and metrics up to date."""
