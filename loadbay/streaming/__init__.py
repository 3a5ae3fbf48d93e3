"""Structured Streaming jobs; each one restarts from the checkpoint under its output root."""
