"""Operators that prepare text for training language models: dedup, quality, mixing, search."""
