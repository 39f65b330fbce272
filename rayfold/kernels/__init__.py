"""Small NumPy routines that run inside Spark tasks, on one bounded chunk of rows at a time."""
