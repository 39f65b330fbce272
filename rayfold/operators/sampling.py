"""Fast channel statistics from a fixed-size subset of images, selected without reading the other images."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, expr, lit, lpad

from rayfold.defaults import STATISTICS_SAMPLE_SIZE, SEED
from rayfold.functions.draws import make_random_key
from rayfold.operators.images import prune_scan, source_file
from rayfold.operators.statistics import channel_statistics, compute_image_stats
from rayfold.schema import STATISTICS_COLUMNS

# Maximum number of paths to merge in the single task that performs the top-N selection.
MAX_MERGED_PATHS = 1_000_000


def _take_first_by_rank(images: DataFrame, sort_key: Column, n_files: int) -> DataFrame:
    """Return the first `n_files` images by a sort key derived from their paths.

    Spark merges each partition's top N rows in a single task, and partitions hold so few images that this is nearly
    every row. Large tables are therefore prefiltered using a sample's cutoff, an upper bound on the true cutoff.
    """

    def build_top_n_predicate(candidates_df: DataFrame) -> Column:
        cutoff, n_rows = (
            candidates_df.orderBy(sort_key)
            .limit(n_files)
            .agg(F.max(sort_key), count("*"))
            .first()
        )
        return sort_key <= cutoff if n_rows == n_files else lit(True)

    paths = images.select("image_path", source_file(images))
    n_total = paths.count()
    if n_total <= n_files:
        return images
    if n_total <= MAX_MERGED_PATHS:
        return images.filter(build_top_n_predicate(paths))
    paths = paths.filter(
        build_top_n_predicate(paths.sample(math.sqrt(n_files / n_total), SEED))
    )
    is_selected = build_top_n_predicate(paths)
    return prune_scan(images, paths.filter(is_selected)).filter(is_selected)


def limit_images(images: DataFrame, n_files: int = STATISTICS_SAMPLE_SIZE) -> DataFrame:
    """Return the first `n_files` images by path."""
    return _take_first_by_rank(images, col("image_path"), n_files)


def sample_images(
    images: DataFrame, n_files: int = STATISTICS_SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Sample images uniformly without replacement. The result depends only on the seed and the paths."""
    random_key = lpad(F.hex(make_random_key(seed, "image_path")), 16, "0")
    return _take_first_by_rank(images, concat(random_key, "image_path"), n_files)


def capped_statistics(
    images: DataFrame, n_files: int = STATISTICS_SAMPLE_SIZE
) -> DataFrame:
    """Compute channel statistics on the first `n_files` images by path. Fast, but covers only the first patients."""
    limited_df = limit_images(images, n_files)
    return channel_statistics(compute_image_stats(limited_df)).select(
        expr("n_images + n_unreadable AS n_files"),
        "n_images",
        limited_df.agg(F.max("image_path")).scalar().alias("last_path"),
        *STATISTICS_COLUMNS,
    )


def sampled_statistics(
    images: DataFrame, n_files: int = STATISTICS_SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Compute channel statistics on a uniform sample of files and include the total file count."""
    return channel_statistics(
        compute_image_stats(sample_images(images, n_files, seed))
    ).select(
        images.agg(count("*")).scalar().alias("n_files"),
        expr("n_images + n_unreadable AS n_sampled"),
        "n_images",
        *STATISTICS_COLUMNS,
    )
