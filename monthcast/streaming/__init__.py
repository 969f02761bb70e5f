"""Structured Streaming jobs that keep the price and close tables current."""
