"""Idempotent sinks that store each micro-batch exactly once, even across retries."""
