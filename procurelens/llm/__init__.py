"""Operators that prepare text for training language models: search, clean, score, mix, de-duplicate and store it."""
