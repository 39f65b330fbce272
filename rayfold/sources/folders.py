"""List and read the files in a directory tree on the executors, using literal paths.

Spark's file sources skip empty files and names that start with `_` or `.`, and interpret paths as globs. That
works for tables, but every file in an image directory must be accounted for.
"""

import errno
from collections.abc import Iterator
from fnmatch import fnmatchcase
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, forall, octet_length, split, when

from rayfold.kernels.arrays import chunk_by_cost
from rayfold.runtime import (
    map_in_arrow,
    ship_package,
    create_local_df,
    default_partition_count,
    create_scratch_dir,
)
from rayfold.sources import files
from rayfold.sources.tables import materialize_table

MAX_NAME_BYTES = 255

# Directories down to this depth are repartitioned across tasks. Each task then lists its subtrees recursively.
_REPARTITIONED_LEVELS = 3

_ENTRY_SCHEMA = (
    "image_path string, modified_at timestamp, n_bytes bigint, is_folder boolean"
)
_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 16 << 20


def is_safe_path(path: Column) -> Column:
    """Check that a relative path is a valid file path that stays under its root. The result is never null.

    The path must have no control characters, and each segment must be 1 to 255 bytes long and neither `.` nor `..`.
    """

    def is_valid_segment(segment: Column) -> Column:
        return octet_length(segment).between(1, MAX_NAME_BYTES) & ~segment.isin(
            ".", ".."
        )

    return (
        ~path.rlike(r"[\x00-\x1F]") & forall(split(path, "/"), is_valid_segment)
    ).eqNullSafe(True)


def list_files_recursive(
    spark: SparkSession, root: str, pattern: str = "*"
) -> DataFrame:
    """List `image_path`, `modified_at` and `n_bytes` for all files at or below the paths matching a glob under `root`.

    The glob supports `*`, `?` and `[...]`. The listing runs once, on the executors, without opening any files.
    """
    if not files.exists(spark, root):
        raise FileNotFoundError(f"{root} does not exist")
    patterns = pattern.split("/")
    entries_df = create_local_df(spark, [("", None, None, True)], _ENTRY_SCHEMA)
    n_levels = max(len(patterns), _REPARTITIONED_LEVELS)
    for level, name_pattern in enumerate(
        patterns + ["*"] * (n_levels + 1 - len(patterns))
    ):
        parents_df = (
            entries_df.filter("is_folder") if level < len(patterns) else entries_df
        )
        expand = partial(
            _expand_directories,
            files.qualify_path(spark, root),
            name_pattern,
            level == n_levels,
        )
        entries_df = map_in_arrow(
            parents_df.repartition(default_partition_count(spark), "image_path"),
            expand,
            _ENTRY_SCHEMA,
        )
    return materialize_table(
        entries_df.filter("NOT is_folder").drop("is_folder"),
        create_scratch_dir(spark, "listing"),
    )


def read_file_content(spark: SparkSession, root: str, path: Column) -> Column:
    """Return a column with the bytes of the file at `path` under `root`, or null if the path is unsafe or not a file.

    Evaluation is lazy, so no files are opened for filtered-out rows or when the query does not use the column.
    """
    ship_package(spark)
    uri = files.qualify_path(spark, root)

    @arrow_udf("binary")
    def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        file_system, root_path = files.locate_in_task(uri)
        for paths in batches:
            contents = (
                name and _read_file_bytes(file_system, f"{root_path}/{name}")
                for name in paths.to_pylist()
            )
            for chunk in chunk_by_cost(
                contents, lambda content: len(content or b""), _BYTES_PER_BATCH
            ):
                yield pa.array(chunk, pa.binary())

    return read_files(when(is_safe_path(path), path))


def _read_file_bytes(file_system: fs.FileSystem, path: str) -> bytes | None:
    try:
        if not file_system.get_file_info(path).is_file:
            return None
    except OSError as error:
        if error.errno == errno.ENAMETOOLONG:
            return None
        raise
    with file_system.open_input_file(path) as file:
        return file.read()


def _expand_directories(
    uri: str, pattern: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each directory row with its entries whose names match `pattern`. File rows pass through unchanged."""
    file_system, root_path = files.locate_in_task(uri)
    root_path = root_path.rstrip("/") + "/"
    for batch in batches:
        is_folder = batch["is_folder"].to_numpy(zero_copy_only=False)
        yield batch.filter(~is_folder)
        matching_entries = (
            (
                entry.path.removeprefix(root_path),
                entry.mtime,
                entry.size,
                not entry.is_file,
            )
            for folder in batch["image_path"].filter(is_folder).to_pylist()
            for entry in file_system.get_file_info(
                fs.FileSelector(root_path + folder, recursive=recursive)
            )
            if entry.type in (fs.FileType.File, fs.FileType.Directory)
            and fnmatchcase(entry.base_name, pattern)
        )
        for rows in batched(matching_entries, _ENTRIES_PER_BATCH):
            yield pa.record_batch(list(zip(*rows)), schema=batch.schema)
