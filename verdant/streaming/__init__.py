"""Structured Streaming jobs over raw collections arriving as files."""
