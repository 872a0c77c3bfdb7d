"""Structured Streaming monitors of a running harvest's landing table."""
