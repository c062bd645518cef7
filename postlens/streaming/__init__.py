"""Structured Streaming forms of the feed jobs, restartable from checkpoints."""
