"""Spark jobs that process events from topics into curated tables, features, models and predictions."""

__version__ = "0.1.0"
