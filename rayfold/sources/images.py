"""Read images from Parquet tables of file bytes or from directories of image files."""

import re
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, substr, url_decode

from rayfold.operators.images import join_image_files
from rayfold.runtime import default_partition_count, create_scratch_dir
from rayfold.sources import files
from rayfold.sources.folders import (
    read_file_content,
    is_safe_path,
    list_files_recursive,
)
from rayfold.sources.tables import read_table, stream_table

_TABLE_NAME = "image_files"

# Limit the files per task, since opening a file costs far more than the size of its listing row suggests.
_FILES_PER_TASK = 2000

# Spark's image source keeps its file list in driver memory, so paths are loaded in batches of this size.
JPEGS_PER_PART = 10_000

# A glob and a regex for JPEG file names, and a regex for paths that Spark's file sources cannot open.
_JPEG_GLOB = "*.[jJ][pP]{[eE],}[gG]"
_JPEG_NAME_REGEX = r"(?i)\.jpe?g\z"
_HIDDEN_PATH_REGEX = r"(^|/)[_.]|:"


def repartition_for_decoding(
    images_df: DataFrame, static_df: DataFrame | None = None
) -> DataFrame:
    """Repartition an image scan across all cores if it has at most one input split per core.

    Decoding costs far more than reading, so a table with few row groups would leave most cores idle. Larger
    tables are returned unchanged, which limits the shuffle to one split per core. For a stream, splits are
    counted from `static_df`, a batch read of its current files.
    """
    n_cores = images_df.sparkSession.sparkContext.defaultParallelism
    n_splits = (images_df if static_df is None else static_df).rdd.getNumPartitions()
    return (
        images_df.repartition(n_cores, "image_path")
        if n_splits <= n_cores
        else images_df
    )


def read_image_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `image_files` table from `data_dir`, partitioned for decoding."""
    return repartition_for_decoding(read_table(spark, data_dir, _TABLE_NAME))


def stream_image_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `image_files` table from `data_dir` as a stream, partitioned for decoding."""
    return repartition_for_decoding(
        stream_table(spark, data_dir, _TABLE_NAME),
        read_table(spark, data_dir, _TABLE_NAME),
    )


def read_image_files(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Read all files found by `list_files_recursive` as an `image_files` table, with paths relative to `root`."""
    return _with_file_bytes(list_files_recursive(spark, root, pattern), root)


def read_decoded_images(
    spark: SparkSession, root: str, pattern: str = "*"
) -> DataFrame:
    """Read the same files as `read_image_files`, decoding those with a JPEG extension using Spark's image source.

    Every image operator accepts the result. Other files are validated exactly as in an `image_files` table.
    So are JPEGs that Spark skips, which are then treated as unreadable.
    """
    listing_df = list_files_recursive(spark, root, pattern)
    should_decode = _is_jpeg() & (col("n_bytes") > 0)
    raw_df = _with_file_bytes(listing_df.filter(~should_decode), root)
    if listing_df.filter(should_decode).isEmpty():
        return raw_df
    return raw_df.unionByName(
        _read_jpegs(spark, root, [pattern]), allowMissingColumns=True
    )


def open_listed_files(rows: DataFrame, root: str, jpeg: bool = False) -> DataFrame:
    """Add file contents and `n_bytes` to `rows`, like `join_image_files` but reading from a directory tree.

    Only the referenced files are opened. Each task reads its files directly, which avoids listing the tree and
    shuffling image data. With `jpeg`, files with a JPEG extension are instead decoded by Spark's image source in
    bounded batches. Their pixels are staged in the shared scratch directory and then joined to `rows`.
    """
    should_decode = _is_jpeg() & lit(jpeg)
    raw_df = _with_file_bytes(rows.filter(~should_decode), root)
    raw_df = raw_df.selectExpr(
        "*",
        "bigint(length(file_bytes)) AS n_bytes",
        "length(file_bytes) >= 0 AS has_file",
    )
    jpeg_df = rows.filter(should_decode)
    if jpeg_df.isEmpty():
        return raw_df
    spark = rows.sparkSession
    existing_df = list_files_recursive(spark, root).join(
        jpeg_df.select("image_path").distinct(), "image_path"
    )
    images_df = _with_file_bytes(existing_df.filter("n_bytes = 0"), root)
    if (
        decoded_df := _read_listed_jpegs(existing_df.filter("n_bytes > 0"), root)
    ) is not None:
        images_df = images_df.unionByName(decoded_df, allowMissingColumns=True)
    return raw_df.unionByName(
        join_image_files(jpeg_df, images_df, "n_bytes"), allowMissingColumns=True
    )


def _with_file_bytes(rows: DataFrame, root: str) -> DataFrame:
    spark = rows.sparkSession
    repartitioned_df = rows.repartition(
        max(default_partition_count(spark), rows.count() // _FILES_PER_TASK)
    )
    return repartitioned_df.withColumn(
        "file_bytes", read_file_content(spark, root, col("image_path"))
    )


def _is_jpeg() -> Column:
    path = col("image_path")
    return (
        is_safe_path(path)
        & path.rlike(_JPEG_NAME_REGEX)
        & ~path.rlike(_HIDDEN_PATH_REGEX)
    )


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _read_listed_jpegs(listing_df: DataFrame, root: str) -> DataFrame | None:
    """Decode the listed JPEGs, or return None if the listing is empty.

    Paths are fetched to the driver in partitions of about `JPEGS_PER_PART` rows each.
    """
    spark = listing_df.sparkSession
    staging_dir = create_scratch_dir(spark, "jpegs")
    schema = None
    paths_df = listing_df.select("image_path").repartition(
        listing_df.count() // JPEGS_PER_PART + 1
    )
    for batch in batched(paths_df.toLocalIterator(), JPEGS_PER_PART):
        decoded_df = _read_jpegs(
            spark, root, [_escape_glob(row.image_path) for row in batch]
        )
        decoded_df.write.mode("append").parquet(staging_dir)
        schema = decoded_df.schema
    return None if schema is None else spark.read.schema(schema).parquet(staging_dir)


def _read_jpegs(spark: SparkSession, root: str, globs: list[str]) -> DataFrame:
    paths = [f"{_escape_glob(root)}/{glob}" for glob in globs]
    images_df = spark.read.load(
        paths, format="image", recursiveFileLookup=True, pathGlobFilter=_JPEG_GLOB
    )
    return images_df.select(
        _relative_path(spark, root),
        col("_metadata.file_modification_time").alias("modified_at"),
        col("_metadata.file_size").alias("n_bytes"),
        "image.height",
        "image.width",
        col("image.nChannels").alias("n_channels"),
        col("image.data").alias("pixels"),
    ).filter(_is_jpeg())


def _relative_path(spark: SparkSession, root: str) -> Column:
    # The path is percent-encoded, not form-encoded, so escape plus signs to keep them from decoding as spaces.
    path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    return substr(
        path, lit(len(files.qualify_path(spark, root).rstrip("/")) + 2)
    ).alias("image_path")
