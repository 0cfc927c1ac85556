"""Structured Streaming jobs for arriving upload files."""
