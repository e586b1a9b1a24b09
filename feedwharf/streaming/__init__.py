"""Structured Streaming: monitor directories and keep tables up to date across restarts."""
