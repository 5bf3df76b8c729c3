"""Structured Streaming loads into bronze and silver tables."""
