"""Readers and writers: stored tables, text lines, result tables and event logs."""
