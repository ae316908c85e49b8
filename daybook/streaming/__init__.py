"""Structured Streaming loads of delivered files as they land."""
