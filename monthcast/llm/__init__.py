"""Preparation of training text: language, duplicates, mixing, tokens, quality, URLs, secrets, personal data."""
