"""Restartable jobs that read from a source and write to a sink.

Each job returns its persisted output as a DataFrame, so callers can inspect or chain it.
"""
