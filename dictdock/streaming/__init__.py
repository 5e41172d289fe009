"""Structured Streaming jobs that process the inboxes incrementally and resume from checkpoints."""
