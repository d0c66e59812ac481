"""Structured Streaming versions of the jobs, sharing the batch expressions."""
