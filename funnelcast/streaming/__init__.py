"""Structured Streaming jobs and their shared source and restart handling."""
