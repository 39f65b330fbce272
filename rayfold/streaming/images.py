"""Streaming channel statistics and inference for incoming image files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rayfold.functions.paths import folder_of
from rayfold.operators.inference import FrozenModel, batch_inference
from rayfold.operators.statistics import channel_statistics, compute_image_stats
from rayfold.schema import STATISTICS_COLUMNS
from rayfold.streaming.sinks import SummaryTable, start

_PREDICTIONS_SCHEMA = (
    "image_path string, status string, scores array<double>, predictions array<int>"
)


def track_statistics(
    images: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain channel statistics and unreadable file counts per folder. State is eight sums per folder."""
    table = _statistics_table(images.sparkSession, output)
    stats_df = channel_statistics(
        compute_image_stats(images), folder_of().alias("folder")
    )
    return start(
        stats_df.writeStream.outputMode("update").foreachBatch(table.upsert),
        output,
        every,
    )


def read_statistics(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest statistics for each folder."""
    return _statistics_table(spark, output).read()


def score_images(
    images: DataFrame, model: FrozenModel, output: str, every: str | None = None
) -> StreamingQuery:
    """Score images and append them to `predictions`. Unreadable files get unscored rows and do not fail the query."""
    writer = (
        batch_inference(images, model)
        .writeStream.format("parquet")
        .option("path", f"{output}/predictions")
    )
    return start(writer, output, every)


def read_scores(spark: SparkSession, output: str) -> DataFrame:
    """Read the predictions written so far."""
    return spark.read.schema(_PREDICTIONS_SCHEMA).parquet(f"{output}/predictions")


def _statistics_table(spark: SparkSession, output: str) -> SummaryTable:
    stats_ddl = ", ".join(f"{name} double" for name in STATISTICS_COLUMNS)
    schema = f"folder string, n_images bigint, n_unreadable bigint, {stats_ddl}"
    return SummaryTable(spark, f"{output}/statistics", schema, ["folder"])
