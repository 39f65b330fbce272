"""Readers and writers for any file system that Spark can access. Existing output is never deleted."""
