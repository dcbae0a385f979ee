"""Structured Streaming versions of the metric jobs, with saved progress."""
