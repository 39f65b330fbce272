"""Text corpus curation for language model training: filtering, deduplication, mixing, packing and search.

Operators take DataFrames with the columns defined in `tables.py`. They read only the columns they need and ignore
the rest, regardless of name. Operators that return documents preserve all input columns.
Intermediate tables are written under `spark.checkpoint.dir`, so they survive executor loss.
"""
