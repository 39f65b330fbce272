"""Validation predicates for numeric and array columns. The predicates never return null."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from rayfold.schema import N_FINDINGS

_INFINITY = "double('Infinity')"


def is_finite(col_name: str) -> Column:
    """Check whether the column holds a number that is neither infinite nor NaN."""
    return expr(f"(abs({col_name}) < {_INFINITY}) IS TRUE")


def is_finite_vector(col_name: str, length: int) -> Column:
    """Check whether the array column holds exactly `length` finite numbers."""
    return _is_bounded_vector(col_name, length, f"> -{_INFINITY}", f"< {_INFINITY}")


def is_probability_vector(col_name: str) -> Column:
    """Check whether the array column holds one number in [0, 1] per finding."""
    return _is_bounded_vector(col_name, N_FINDINGS, ">= 0", "<= 1")


def has_nan(col_name: str) -> Column:
    """Check whether the array column contains NaN."""
    return expr(f"array_contains({col_name}, float('NaN')) IS TRUE")


def _is_bounded_vector(
    col_name: str, length: int, min_condition: str, max_condition: str
) -> Column:
    # With no match, `array_contains` returns null if any element is null, so one call rejects both NaN and null.
    # Unlike `forall`, these functions keep the filter in whole-stage codegen.
    return expr(
        f"(size({col_name}) = {length} AND NOT array_contains({col_name}, float('NaN')) "
        f"AND array_min({col_name}) {min_condition} AND array_max({col_name}) {max_condition}) IS TRUE"
    )
