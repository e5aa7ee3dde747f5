"""Restartable Structured Streaming loads of a message log into day tables, and running counts."""
