"""Structured Streaming jobs that keep their progress and survive restarts."""
