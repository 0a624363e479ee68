"""Continuous loads of landed responses with Structured Streaming."""
