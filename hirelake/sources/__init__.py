"""Readers for stored tables and landed API responses."""
