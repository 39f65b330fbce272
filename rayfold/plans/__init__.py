"""End-to-end batch jobs that take input DataFrames and an output directory, write tables, and return the main one.

Jobs fail rather than overwrite existing tables. Jobs designed to be rerun publish a new
version instead; see `rayfold.sources.versions`.
"""
