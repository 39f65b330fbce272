"""Decode image files and join them to manifests."""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit, xxhash64

from rayfold.functions.labels import pack_labels
from rayfold.kernels.arrays import chunk_by_cost
from rayfold.operators.joins import (
    find_hot_keys,
    fits_broadcast,
    bloom_filter_by_keys,
    semi_join,
    skew_join,
)
from rayfold.operators.pictures import (
    RGB_TO_BGR_INDICES,
    map_image_rows,
    mark_readable,
    select_image_columns,
)
from rayfold.operators.transforms import RGB_PIXELS
from rayfold.runtime import estimate_scan_bytes, default_partition_count
from rayfold.schema import MANIFEST_COLUMNS

# An image table, or a function that replaces `join_image_files` by reading each row's file directly.
ImageSource = DataFrame | Callable[[DataFrame], DataFrame]

# Maximum number of files in a file-pruning filter.
MAX_LISTED_FILES = 10_000

# Approximate number of images that a resumable job processes between checkpoints.
IMAGES_PER_PART = 5_000_000

_MIN_IMAGES_PER_TASK = 128
_SHUFFLED_BYTES_PER_TASK = 128 << 20


def filter_by_path_prefix(images_df: DataFrame, prefix: str) -> DataFrame:
    """Keep images whose path starts with `prefix`. The filter is pushed down to the scan, before any decoding."""
    return images_df.filter(col("image_path").startswith(prefix))


def source_file(images_df: DataFrame) -> Column:
    """Return each row's source file path, or an empty string if the table is not a direct file scan."""
    try:
        return images_df.metadataColumn("_metadata")["file_path"].alias("source_file")
    except AnalysisException:
        return lit("").alias("source_file")


def prune_scan(images_df: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Prune the scan to the `source_file` values in `selected_df`, if there are at most `MAX_LISTED_FILES`.

    A row-level filter or join would still read the image bytes of the whole table; pruning skips the other files.
    """
    files = (
        selected_df.select("source_file")
        .distinct()
        .limit(MAX_LISTED_FILES + 1)
        .collect()
    )
    if len(files) > MAX_LISTED_FILES:
        return images_df
    return _filter_by_source_files(images_df, [row.source_file for row in files])


def iter_pending_chunks(
    images_df: DataFrame,
    processed_df: DataFrame,
    images_per_part: int = IMAGES_PER_PART,
) -> Iterator[DataFrame]:
    """Yield the images not in `processed_df`, in chunks of about `images_per_part`.

    Paths in `processed_df` must be distinct. One scan of the path column classifies source files as fully processed,
    new or partially processed. Fully processed files are skipped and new files are read without a join, so only
    partially processed files need a join on path.
    """
    flagged_df = images_df.select("image_path", source_file(images_df)).join(
        processed_df.select("image_path", lit(True).alias("is_done")),
        "image_path",
        "left",
    )
    file_counts_df = flagged_df.groupBy("source_file").agg(
        expr("count_if(is_done IS NULL) AS n_new"), count("*").alias("n_all")
    )
    pending_files = file_counts_df.filter("n_new > 0").toLocalIterator()
    for chunk in chunk_by_cost(
        pending_files,
        lambda file: max(file.n_new, images_per_part / MAX_LISTED_FILES),
        images_per_part,
    ):
        scans = []
        if new_files := [
            file.source_file for file in chunk if file.n_new == file.n_all
        ]:
            scans.append(_filter_by_source_files(images_df, new_files))
        if partial_files := [
            file.source_file for file in chunk if file.n_new < file.n_all
        ]:
            partial_df = _filter_by_source_files(images_df, partial_files)
            scans.append(
                semi_join(
                    partial_df,
                    partial_df.select("image_path").join(
                        processed_df, "image_path", "left_anti"
                    ),
                )
            )
        pending_df = reduce(DataFrame.unionByName, scans)
        # A table that is not a direct file scan is treated as a single file and bucketed by path hash.
        n_buckets = math.ceil(max(file.n_new for file in chunk) / images_per_part)
        for bucket_no in range(n_buckets):
            yield (
                pending_df.filter(
                    f"pmod(xxhash64(image_path), {n_buckets}) = {bucket_no}"
                )
                if n_buckets > 1
                else pending_df
            )


def get_pending_images(images_df: DataFrame, processed_df: DataFrame) -> DataFrame:
    """Return the union of all chunks from `iter_pending_chunks`."""
    return reduce(
        DataFrame.unionByName,
        iter_pending_chunks(images_df, processed_df),
        images_df.limit(0),
    )


def _filter_by_source_files(images_df: DataFrame, files: Sequence[str]) -> DataFrame:
    return images_df.filter(source_file(images_df).isin(files))


def decode_images(images_df: DataFrame) -> DataFrame:
    """Decode each file to the pixel layout of Spark's image data source, with a `status` of `ok` or `unreadable`."""

    def to_spark_layout(image: np.ndarray) -> tuple:
        n_channels, height, width = image.shape
        return (
            height,
            width,
            n_channels,
            image[RGB_TO_BGR_INDICES[n_channels]].transpose(1, 2, 0).tobytes(),
        )

    schema = "height int, width int, n_channels int, pixels binary"
    return map_image_rows(
        select_image_columns(images_df), to_spark_layout, schema, keep_alpha=True
    ).selectExpr(
        "image_path",
        "height",
        "width",
        "n_channels",
        "pixels",
        "IF(readable, 'ok', 'unreadable') AS status",
    )


def lookup_encoded_images(paths_df: DataFrame, image_source: ImageSource) -> DataFrame:
    """Join distinct paths to their encoded images and add `has_file`. Paths without a file may be dropped."""
    if callable(image_source) or not fits_broadcast(paths_df):
        return join_image_files(paths_df, image_source)
    return _select_image_files(image_source).join(broadcast(paths_df), "image_path")


def join_image_files(
    df: DataFrame,
    image_source: ImageSource,
    *extra_cols: str,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Left join each row to its encoded image, `extra_cols` and `has_file`, which is null if the file is missing.

    If the rows fit the broadcast limit, they are broadcast to avoid shuffling the images. Otherwise, unreferenced
    files are filtered out at the scan and the rest are shuffled, with the partition count based on the image table's
    size in bytes. In both cases, hot paths are salted across tasks. See `skew_join` for salting and `keys_from`.
    """
    if callable(image_source):
        return image_source(df)
    keys_df = df if keys_from is None else keys_from
    if not fits_broadcast(keys_df):
        n_bytes = (
            image_source.agg(F.sum("n_bytes")).first()[0]
            if "n_bytes" in image_source.columns
            else estimate_scan_bytes(image_source)
        )
        n_tasks = max(
            default_partition_count(df.sparkSession),
            (n_bytes or 0) // _SHUFFLED_BYTES_PER_TASK,
        )
        filtered_images_df = bloom_filter_by_keys(
            _select_image_files(image_source, *extra_cols), keys_df, "image_path"
        )
        return skew_join(
            df,
            filtered_images_df,
            "image_path",
            "left",
            n_tasks=n_tasks,
            keys_from=keys_df,
        )

    _, hot_hashes = find_hot_keys(keys_df, "image_path")
    is_hot = xxhash64("image_path").isin(list(hot_hashes))
    non_hot_df = df.filter(~is_hot)
    existing_paths_df = image_source.select("image_path").join(
        broadcast(keys_df.select("image_path")), "image_path", "left_semi"
    )
    unmatched_df = non_hot_df.join(
        broadcast(existing_paths_df), "image_path", "left_anti"
    )
    matched_df = _select_image_files(image_source, *extra_cols).join(
        broadcast(non_hot_df), "image_path"
    )
    joined_df = matched_df.unionByName(unmatched_df, allowMissingColumns=True)
    if not hot_hashes:
        return joined_df
    hot_images_df = _select_image_files(
        prune_scan(
            image_source, image_source.filter(is_hot).select(source_file(image_source))
        ),
        *extra_cols,
    ).filter(is_hot)
    hot_joined_df = skew_join(
        df.filter(is_hot),
        hot_images_df,
        "image_path",
        "left",
        rows_per_task=_MIN_IMAGES_PER_TASK,
    )
    return joined_df.unionByName(hot_joined_df)


def _select_image_files(images_df: DataFrame, *extra_cols: str) -> DataFrame:
    return select_image_columns(images_df, *extra_cols).withColumn(
        "has_file", lit(True)
    )


def file_status() -> Column:
    """Return `ok`, `unreadable` or `missing` for `join_image_files` rows after their images have been decoded."""
    return expr(
        "CASE WHEN readable THEN 'ok' WHEN has_file THEN 'unreadable' ELSE 'missing' END"
    )


def attach_images(manifest_df: DataFrame, images_df: DataFrame) -> DataFrame:
    """Return RGB pixels, a raw `labels` vector and the file `status` for each manifest row.

    Columns outside the manifest schema, such as a split name, are preserved.
    """
    extra_cols = [name for name in manifest_df.columns if name not in MANIFEST_COLUMNS]
    labeled_df = manifest_df.select(
        *extra_cols, "image_path", pack_labels().alias("labels")
    )
    return map_image_rows(
        join_image_files(labeled_df, images_df), RGB_PIXELS.render, RGB_PIXELS.columns
    ).select(
        *extra_cols,
        "image_path",
        *RGB_PIXELS.names,
        "labels",
        file_status().alias("status"),
    )


def require_status(df: DataFrame, expected: str) -> None:
    """Raise `ValueError` with an example path if any row's `status` differs from `expected`."""
    if (
        row := df.filter(col("status") != expected)
        .select("image_path", "status")
        .first()
    ):
        raise ValueError(f"image {row.image_path} is {row.status}")


def audit_image_tree(manifest_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Report each `missing`, `unreadable` or `unlisted` path with its manifest row count and file size.

    Files are reduced to a flag and a size before the shuffle. They are combined with the manifest by a union and
    aggregation rather than an outer join, so hot paths benefit from map-side aggregation.
    """
    sized_df = (
        files_df
        if "n_bytes" in files_df.columns
        else files_df.selectExpr("*", "bigint(length(file_bytes)) AS n_bytes")
    )
    checked_df = mark_readable(
        select_image_columns(sized_df, "n_bytes"), keep_picture=False
    )
    listed_df = manifest_df.filter("image_path IS NOT NULL").select(
        "image_path", lit(True).alias("listed")
    )
    problem_sql = "CASE WHEN readable IS NULL THEN 'missing' WHEN NOT readable THEN 'unreadable' ELSE 'unlisted' END"
    return (
        checked_df.unionByName(listed_df, allowMissingColumns=True)
        .groupBy("image_path")
        .agg(
            *map(
                expr,
                [
                    "max(readable) AS readable",
                    "count(listed) AS n_listed",
                    "max(n_bytes) AS n_bytes",
                ],
            )
        )
        .filter("readable IS NOT TRUE OR n_listed = 0")
        .selectExpr("image_path", f"{problem_sql} AS problem", "n_listed", "n_bytes")
    )
