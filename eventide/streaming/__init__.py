"""Structured Streaming jobs: live statistics, recoverable writes, stream sessions."""
