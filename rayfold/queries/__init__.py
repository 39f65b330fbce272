"""Predefined jobs over a data directory. Each is a function that takes `(spark, data_dir)` and returns its result.

Jobs run the operators, plans and streams with the study's default settings. Any output files are written to
a new directory under `spark.checkpoint.dir`; to override the location or settings, call the plan directly.
Each `<module>_sql.py` holds the equivalent DuckDB queries for the results that can be expressed in SQL.
"""
