"""Structured Streaming jobs that resume from their checkpoints without data loss or duplicates.

Rows can arrive days late and must still be processed, so no job sets a watermark. Small state is kept in
Spark's state store; history that grows with the input is stored in Parquet (`rayfold.streaming.sinks`).
"""
