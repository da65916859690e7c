"""Spark jobs for a game store's star-schema warehouse and analytics."""

__version__ = "0.1.0"
