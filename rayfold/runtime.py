"""Spark session utilities: shared scratch directories, shipping this package to executors,
and size-checked data transfer between the driver and the cluster."""

import io
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rayfold.sources import files

# Spark config for CLI sessions. Capturing the Python call site costs several JVM calls per column expression,
# and iterative jobs reuse more generated classes than the default codegen cache holds.
SESSION_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_UNKNOWN_SIZE = 2**63 - 1
_shipped_contexts = weakref.WeakSet()
_ship_lock = threading.Lock()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """A new folder that all executors can reach, beneath the session's `spark.checkpoint.dir`.

    Where that is not set and Spark runs in a single process, a temporary folder stands in for it.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that the whole cluster shares"
            )
        root = _local_scratch_dir()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@cache
def _local_scratch_dir() -> str:
    return f"file:{tempfile.mkdtemp(prefix='rayfold-')}"


def map_in_arrow(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Ship this package to the executors, then apply `func` with `DataFrame.mapInArrow`."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks defined after this call. Ships it once per application."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        package_dir = Path(__file__).parent
        if package_dir.is_dir():
            buffer = io.BytesIO()
            zip_path = f"{create_scratch_dir(spark, package_dir.name)}.zip"
            with zipfile.ZipFile(buffer, "w") as archive:
                for module in sorted(
                    set(package_dir.rglob("*.py")) - set(package_dir.rglob("*_sql.py"))
                ):
                    archive.writestr(
                        str(module.relative_to(package_dir.parent)), module.read_bytes()
                    )
            files.write_bytes(spark, zip_path, buffer.getvalue())
            spark.sparkContext.addPyFile(files.qualify_path(spark, zip_path))
        _shipped_contexts.add(spark.sparkContext)


def default_partition_count(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism, to use all cores."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def partition_count_for_rows(
    spark: SparkSession, n_rows: int, rows_per_task: int
) -> int:
    """Return a partition count targeting `rows_per_task` rows each, capped at `default_partition_count`."""
    return min(n_rows // rows_per_task + 1, default_partition_count(spark))


def estimate_scan_bytes(df: DataFrame) -> int:
    """Estimate the size of a DataFrame's input files and local relations from plan statistics, without a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small table, such as settings or model parameters. Raise ValueError if it exceeds `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{description} has more than {limit} rows")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which Spark reads without starting a Python task."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so that small jobs can use cores left idle by large ones."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
