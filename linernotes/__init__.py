"""Spark jobs that turn a crawled music catalogue into a warehouse, and analyse it."""

__version__ = "0.1.0"
