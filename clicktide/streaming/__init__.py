"""Streaming job execution and cross-batch state for counts, windows and timers."""
