"""Structured Streaming jobs over landing folders of arriving document and archive files."""
