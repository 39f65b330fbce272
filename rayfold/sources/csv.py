"""Read and write CSV with headers, preserving whitespace, quotes, line breaks, and empty strings versus nulls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Spark reads fields equal to this marker as null. Unquoted empty fields are always null, so a marker that
# never occurs in real data lets quoted empty fields be read as empty strings.
_NULL_MARKER = "\0null\0"


def write_csv(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write a DataFrame to a new directory of CSV files with RFC 4180 quoting."""
    df.write.partitionBy(*partition_by).csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = True
) -> DataFrame:
    """Read a CSV file or directory, failing on any header or record that does not match the schema.

    With `multi_line`, values may contain line breaks, but each file is read by a single task. This works
    best for a directory of part files.
    """
    strict_reader = spark.read.options(
        header=True, enforceSchema=False, mode="FAILFAST"
    )
    return strict_reader.csv(
        path, schema, escape='"', multiLine=multi_line, nullValue=_NULL_MARKER
    )
