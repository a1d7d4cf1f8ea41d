"""Structured Streaming jobs over incident event files."""
