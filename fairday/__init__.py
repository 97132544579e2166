"""Spark jobs for weather datasets, outing models, monitoring and day planning."""

__version__ = "0.1.0"
