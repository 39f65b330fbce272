"""Spark jobs for multi-label chest X-ray studies whose labels may be blank or uncertain."""

__version__ = "0.1.0"
