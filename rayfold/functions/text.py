"""Strict parsing of numbers and CSV fields from string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

# Spark's casts also accept surrounding whitespace, "NaN" and suffixes such as "1d"; these patterns reject them.
_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

# Matches a comma and the field after it. An unterminated quote extends to the end of the line.
_CSV_FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+"?)*+)'


def parse_integer_sql(expr: str) -> str:
    """Build SQL that parses a string expression as a 32-bit integer, or null if invalid."""
    return rf"IF({expr} RLIKE r'\A{_INTEGER_PATTERN}\z', try_cast({expr} AS int), NULL)"


def parse_decimal_sql(expr: str) -> str:
    """Build SQL that parses a string expression in decimal or scientific notation as a double, or null if invalid."""
    return (
        rf"IF({expr} RLIKE r'\A{_DECIMAL_PATTERN}\z', try_cast({expr} AS double), NULL)"
    )


def strip_carriage_return(col_name: str) -> Column:
    """Remove a single trailing carriage return from a string column, if present."""
    return F.expr(
        rf"IF(endswith({col_name}, '\r'), left({col_name}, length({col_name}) - 1), {col_name})"
    )


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields, removing enclosing quotes and preserving whitespace.

    Unlike `from_csv`, this preserves the field count, which distinguishes truncated lines from empty fields.
    """

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.like('"%"'), unescaped).otherwise(field)

    fields = regexp_extract_all(concat(lit(","), line), lit(_CSV_FIELD_PATTERN), 1)
    return when(line.contains('"'), transform(fields, unquote)).otherwise(
        split(line, ",")
    )
