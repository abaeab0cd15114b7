"""Structured Streaming jobs for the statement, change and export feeds."""
