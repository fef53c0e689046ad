"""Clickstream models for prediction, segmentation, recommendation and forecasting."""
