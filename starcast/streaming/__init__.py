"""Structured Streaming jobs that keep features, predictions and the model up to date."""
