"""Structured Streaming jobs over arriving box-score files."""
