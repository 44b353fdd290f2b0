"""Readers and writers: declared-schema tables, keyed JSON files and versioned tables."""
