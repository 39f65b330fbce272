"""Streaming jobs that run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from rayfold.operators.inference import BlockNetwork
from rayfold.runtime import create_scratch_dir
from rayfold.sources.images import stream_image_table
from rayfold.sources.tables import read_table, stream_table
from rayfold.streaming import images, manifests, metrics


def stream_prepare_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, relabel and split manifest lines as they arrive."""
    output_dir = create_scratch_dir(spark, "stream-splits")
    manifests.prepare_splits(
        stream_table(spark, data_dir, "manifest_lines"), output_dir
    ).awaitTermination()
    return manifests.read_prepared(spark, output_dir)


def stream_image_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update channel statistics and corrupt file counts per directory as files arrive."""
    output_dir = create_scratch_dir(spark, "stream-statistics")
    images.track_statistics(
        stream_image_table(spark, data_dir), output_dir
    ).awaitTermination()
    return images.read_statistics(spark, output_dir)


def stream_score_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score images with the frozen network as they arrive."""
    output_dir = create_scratch_dir(spark, "stream-scores")
    network = BlockNetwork.from_table(read_table(spark, data_dir, "frozen_network"))
    images.score_images(
        stream_image_table(spark, data_dir), network.scores, output_dir
    ).awaitTermination()
    return images.read_scores(spark, output_dir)


def stream_evaluate_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the loss and penalized AUC of each pass as model outputs arrive."""
    output_dir = create_scratch_dir(spark, "stream-passes")
    metrics.track_passes(
        stream_table(spark, data_dir, "pass_outputs"), output_dir
    ).awaitTermination()
    return metrics.read_pass_metrics(spark, output_dir)


def stream_learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update learning curves incrementally, flagging each run's current best epoch and any NaN training loss."""
    output_dir = create_scratch_dir(spark, "stream-curves")
    metrics.track_curves(
        stream_table(spark, data_dir, "batch_log"), output_dir
    ).awaitTermination()
    return metrics.read_curves(spark, output_dir)


def stream_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update confusion counts and F1 as test scores arrive. Rescoring an image replaces its previous result."""
    output_dir = create_scratch_dir(spark, "stream-confusion")
    manifest_df = read_table(spark, data_dir, "test_manifest")
    metrics.track_confusion(
        stream_table(spark, data_dir, "test_scores"), manifest_df, output_dir
    ).awaitTermination()
    return metrics.read_confusion(spark, output_dir)
