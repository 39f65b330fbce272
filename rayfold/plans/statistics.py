"""Jobs that produce the channel statistics file."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from rayfold.defaults import TRAINING_FOLDER
from rayfold.operators import statistics
from rayfold.operators.images import filter_by_path_prefix, get_pending_images
from rayfold.operators.sampling import limit_images
from rayfold.operators.splits import DEFAULT_PREPARATION, Preparation
from rayfold.runtime import run_concurrently, create_local_df
from rayfold.sources.channel_stats import STATISTICS_FILE, write_channel_stats
from rayfold.sources.tables import materialize_table
from rayfold.sources.versions import Versions

_UTC_DATE_EXPR = "date_from_unix_date(int(floor(unix_seconds(modified_at) / 86400)))"


def write_image_statistics(
    images: DataFrame,
    output: str,
    folder: str = TRAINING_FOLDER,
    limit: int | None = None,
    std_mode: str = "mean_of_stds",
) -> DataFrame:
    """Compute channel statistics for images whose path starts with `folder` and return them as a single row.

    If `limit` is set, only the first `limit` images are used.
    Writes the statistics file, the per-image `moments` table, and the `unreadable` table of image paths.
    """
    spark = images.sparkSession
    images = filter_by_path_prefix(images, folder)
    if limit is not None:
        images = limit_images(images, limit)
    moments_df = materialize_table(
        statistics.compute_image_stats(images), f"{output}/moments"
    )
    stats_df = statistics.channel_statistics(moments_df)
    unreadable_df = moments_df.filter("NOT readable").select("image_path")
    stats_row, _ = run_concurrently(
        spark,
        stats_df.first,
        lambda: unreadable_df.write.parquet(f"{output}/unreadable"),
    )
    if std_mode != "mean_of_stds":
        stats_row = Row(
            **stats_row.asDict()
            | statistics.channel_std(moments_df, std_mode).first().asDict()
        )
    write_channel_stats(spark, stats_row, f"{output}/{STATISTICS_FILE}")
    return create_local_df(spark, [stats_row], stats_df.schema.toDDL())


def write_split_statistics(
    train: DataFrame,
    test: DataFrame,
    images: DataFrame,
    output: str,
    preparation: Preparation = DEFAULT_PREPARATION,
) -> DataFrame:
    """Write per-split channel statistics, and a statistics file computed from the training split only."""
    stats_df = materialize_table(
        statistics.split_channel_statistics(train, test, images, preparation),
        f"{output}/by_split",
    )
    write_channel_stats(
        images.sparkSession,
        stats_df.filter("split = 'train'").first(),
        f"{output}/{STATISTICS_FILE}",
    )
    return stats_df


def update_image_statistics(
    images: DataFrame, output: str, folder: str = TRAINING_FOLDER
) -> DataFrame:
    """Incrementally add unprocessed images to the stored daily totals and return cumulative statistics by date.

    Files are tracked by path, so a late-arriving file counts toward its own date, and reloading a date is
    idempotent and decodes nothing. Each load's file list and totals are committed atomically.
    """
    spark = images.sparkSession
    load_store = Versions(spark, f"{output}/loads")
    previous_load_dirs = list(load_store.folders.values())
    pending_df = filter_by_path_prefix(images, folder).withColumn(
        "arrival_date", expr(_UTC_DATE_EXPR)
    )
    if previous_load_dirs:
        pending_df = get_pending_images(
            pending_df,
            spark.read.parquet(*(f"{path}/moments" for path in previous_load_dirs)),
        )
    with load_store.publish() as load_dir:
        moments_df = materialize_table(
            statistics.compute_image_stats(pending_df, "arrival_date"),
            f"{load_dir}/moments",
        )
        totals_df = statistics.aggregate_totals(
            moments_df, lit(folder).alias("folder"), "arrival_date"
        )
        if previous_load_dirs:
            combined_df = totals_df.unionByName(
                spark.read.parquet(f"{previous_load_dirs[-1]}/totals")
            )
            sum_exprs = (F.sum(name).alias(name) for name in statistics.TOTAL_COLUMNS)
            totals_df = combined_df.groupBy("folder", "arrival_date").agg(*sum_exprs)
        totals_df = materialize_table(totals_df, f"{load_dir}/totals")
    stats_df = (
        statistics.cumulative_statistics(totals_df)
        .filter(col("folder") == folder)
        .drop("folder")
    )
    write_channel_stats(
        spark,
        stats_df.orderBy(desc("arrival_date")).first(),
        f"{output}/{STATISTICS_FILE}",
    )
    return stats_df
