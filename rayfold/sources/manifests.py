"""Read and write manifests and dataset splits as CSV files with headers."""

import csv
import uuid
from collections.abc import Mapping
from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from rayfold.defaults import SPLIT_FILES
from rayfold.functions.labels import pack_labels
from rayfold.functions.paths import resolve_paths
from rayfold.operators.ordered import running_sums
from rayfold.runtime import run_concurrently
from rayfold.schema import MANIFEST, MANIFEST_COLUMNS, MANIFEST_HEADER
from rayfold.sources import files
from rayfold.sources.csv import read_csv, write_csv

_FILE_SCHEMA = StructType(
    [
        StructField(name, field.dataType)
        for name, field in zip(MANIFEST_HEADER, MANIFEST)
    ]
)


def read_manifest(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read a manifest from a CSV file or directory, failing on a header mismatch or malformed row.

    The explicit schema keeps labels as doubles even if a column is empty or contains only integers.
    To quarantine malformed rows instead of failing, use `read_delivery_lines`.
    """
    _check_first_header(spark, path)
    return read_csv(spark, path, _FILE_SCHEMA, multi_line).toDF(*MANIFEST_COLUMNS)


def read_delivery_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of CSV deliveries as numbered raw lines with the `manifest_lines` schema.

    `delivery_id` is a hash of the file path. Large files are read and numbered per file block.
    """
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "xxhash64(_metadata.file_path) AS delivery_id",
        "_metadata.file_modification_time AS received_at",
        "_metadata.file_block_start AS block_start",
        "monotonically_increasing_id() AS scan_order",
        "value AS line_text",
    )
    numbered_df = running_sums(
        lines, ["delivery_id"], col("block_start"), ["scan_order"], {"line_no": "1L"}
    )
    return numbered_df.select("delivery_id", "line_no", "received_at", "line_text")


def get_split_path(root: str, name: str) -> str:
    """Return the path of a split, which may be a single file or a directory."""
    return f"{root}/{name}.csv"


def write_splits(
    splits: Mapping[str, DataFrame], root: str, single_file: bool = False
) -> None:
    """Write each split to `<root>/<name>.csv`, failing before any write if a target already exists.

    By default each split is a directory written in parallel. Set `single_file` for tools that cannot read
    a directory. A single task writes that file, so use it only for manifests small enough for those tools.
    """
    spark = next(iter(splits.values())).sparkSession
    targets = {get_split_path(root, name): df for name, df in splits.items()}
    if existing_paths := [path for path in targets if files.exists(spark, path)]:
        raise FileExistsError(f"refusing to overwrite {', '.join(existing_paths)}")
    run_concurrently(
        spark,
        *(partial(_write_split, df, path, single_file) for path, df in targets.items()),
    )


def read_split(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the manifest rows of the given split."""
    path = get_split_path(root, name)
    if not files.exists(spark, path):
        raise FileNotFoundError(
            f"there is no split named {name!r}: {path} does not exist"
        )
    return read_manifest(spark, path, multi_line=True)


def load_split(
    spark: SparkSession, root: str, name: str, image_root: str = "../"
) -> DataFrame:
    """Load a split as a dataset with each image's `labels` vector and `file_path` resolved against `image_root`."""
    return read_split(spark, root, name).select(
        lit(name).alias("split_name"),
        lit(name == SPLIT_FILES["test"]).alias("is_test"),
        resolve_paths(image_root).alias("file_path"),
        pack_labels().alias("labels"),
    )


def _check_first_header(spark: SparkSession, path: str) -> None:
    """Fail fast on a mismatched column in the first file's header. Spark validates the other headers on read."""
    for (line,) in spark.read.text(path).head(1):
        (header,) = csv.reader([line])
        for position, (expected, actual) in enumerate(
            zip_longest(MANIFEST_HEADER, header), start=1
        ):
            if expected != actual:
                raise ValueError(
                    f"column {position} of {path} should be {expected!r}, but is {actual!r}"
                )


def _write_split(rows: DataFrame, path: str, single_file: bool) -> None:
    rows = rows.select(*MANIFEST_COLUMNS).toDF(*MANIFEST_HEADER)
    if not single_file:
        write_csv(rows, path)
        return
    staging_dir = f"{path.rpartition('/')[0]}/_staging/{uuid.uuid4().hex}"
    write_csv(rows.repartition(1), staging_dir)
    (part_file,) = files.list_matching_names(rows.sparkSession, staging_dir, "part-*")
    files.rename(rows.sparkSession, f"{staging_dir}/{part_file}", path)
