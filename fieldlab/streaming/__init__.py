"""Structured Streaming jobs: landing reads and frames, and stateful monitors."""
