"""Structured Streaming jobs: the same transforms as the batch jobs, run incrementally."""
