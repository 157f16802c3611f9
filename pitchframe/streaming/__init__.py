"""Structured Streaming jobs that incrementally update published tables and resume from checkpoints."""
