"""Test helpers for comparing tables and inspecting query plans."""

import contextlib
import io
import math
from collections.abc import Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from rayfold.schema import TABLES
from tests.datasets import to_arrow


def table(spark: SparkSession, table_name: str, rows: Sequence[Sequence]) -> DataFrame:
    """Create a DataFrame from rows using the named table's schema."""
    return spark.createDataFrame(to_arrow(table_name, rows))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats to 9 significant digits."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _columns(actual) == _columns(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert_close(actual_row, expected_row)


def assert_close(actual: Sequence, expected: Sequence) -> None:
    """Assert that two rows are equal, comparing floats to 9 significant digits."""
    for left, right in zip(actual, expected, strict=True):
        if isinstance(left, float) and isinstance(right, float):
            both_nan = math.isnan(left) and math.isnan(right)
            assert both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11), (
                actual,
                expected,
            )
        else:
            assert left == right, (actual, expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_files_per_scan(df: DataFrame, column: str) -> list[int]:
    """Return the file count of each Parquet scan that reads `column`. `df` must already have been collected."""
    counts = []
    plans = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while plans:
        leaves = plans.pop().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if "QueryStage" in leaf.nodeName():
                plans.append(leaf.plan())
            elif (
                "Scan parquet" in leaf.nodeName()
                and column in leaf.requiredSchema().fieldNames()
            ):
                counts.append(leaf.metrics().apply("numFiles").value())
    return counts


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def collect_by_path(df: DataFrame) -> dict[str, dict]:
    """Collect rows into a dict keyed by `image_path`, which must be unique."""
    rows = df.toArrow().to_pylist()
    rows_by_path = {row["image_path"]: row for row in rows}
    assert len(rows_by_path) == len(rows)
    return rows_by_path


def _columns(arrow_table: pa.Table) -> list[tuple]:
    return [
        (field.name, field.type.id, getattr(field.type, "value_type", None))
        for field in arrow_table.schema
    ]


def _sorted_rows(arrow_table: pa.Table) -> list[list]:
    def flatten_row(row: tuple) -> list:
        return [
            item
            for value in row
            for item in ([len(value), *value] if isinstance(value, list) else [value])
        ]

    def sort_key(row: list) -> tuple:
        non_floats = [value for value in row if not isinstance(value, float)]
        floats = [
            math.inf if math.isnan(value) else value
            for value in row
            if isinstance(value, float)
        ]
        return repr(non_floats), [value is None for value in row], floats

    return sorted(
        map(flatten_row, zip(*(column.to_pylist() for column in arrow_table.columns))),
        key=sort_key,
    )
