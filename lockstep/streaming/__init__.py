"""Structured Streaming jobs. Each processes the available input, checkpoints its progress and stops."""
