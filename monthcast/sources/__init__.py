"""Readers for the stored price, market, quote, indicator, shock and model tables."""
