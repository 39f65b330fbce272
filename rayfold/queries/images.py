"""Queries for image decoding, statistics, preprocessing and scoring."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from rayfold.defaults import TRAINING_FOLDER
from rayfold.functions.draws import JITTER_NAMES
from rayfold.operators import images, inference, sampling, statistics, transforms
from rayfold.operators.manifests import union_manifests
from rayfold.plans import images as image_plans
from rayfold.plans import statistics as statistics_plans
from rayfold.runtime import create_scratch_dir
from rayfold.sources.features import read_features
from rayfold.sources.images import read_image_table
from rayfold.sources.tables import read_table, read_tables


def _read_training_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return images.filter_by_path_prefix(
        read_image_table(spark, data_dir), TRAINING_FOLDER
    )


def _load_network(spark: SparkSession, data_dir: str) -> inference.BlockNetwork:
    return inference.BlockNetwork.from_table(
        read_table(spark, data_dir, "frozen_network")
    )


def read_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the image files into a table of pixel rows, excluding corrupt files."""
    return image_plans.write_decoded_images(
        read_image_table(spark, data_dir), create_scratch_dir(spark, "decoded")
    )


def attach_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each row of both manifests to its decoded image and add its label vector."""
    manifest_df = union_manifests(
        *read_tables(spark, data_dir, "train_manifest", "test_manifest")
    )
    return image_plans.write_attached_images(
        manifest_df,
        read_image_table(spark, data_dir),
        create_scratch_dir(spark, "attached"),
    )


def audit_image_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the manifests with the image directory and report missing, unreadable and unlisted files."""
    manifest_df = union_manifests(
        *read_tables(spark, data_dir, "train_manifest", "test_manifest")
    )
    return images.audit_image_tree(manifest_df, read_image_table(spark, data_dir))


def image_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-channel mean and standard deviation of each image."""
    return statistics.image_moments(
        statistics.compute_image_stats(read_image_table(spark, data_dir))
    )


def image_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the training images and write the channel means and standard deviations used for normalization."""
    return statistics_plans.write_image_statistics(
        read_image_table(spark, data_dir), create_scratch_dir(spark, "statistics")
    )


def update_image_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative channel statistics by date from incrementally updated totals."""
    return statistics_plans.update_image_statistics(
        read_image_table(spark, data_dir), create_scratch_dir(spark, "statistics")
    )


def channel_std_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-channel standard deviation of the training images under each supported definition."""
    return statistics.channel_std_modes(
        statistics.compute_image_stats(_read_training_images(spark, data_dir))
    )


def capped_image_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate channel statistics from the first 2,000 training files."""
    return sampling.capped_statistics(_read_training_images(spark, data_dir))


def sampled_image_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate channel statistics from a uniform sample of 2,000 training files."""
    return sampling.sampled_statistics(_read_training_images(spark, data_dir))


def split_channel_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-split channel statistics and write a statistics file from the training split only."""
    train_df, test_df = read_tables(spark, data_dir, "train_manifest", "test_manifest")
    images_df = read_image_table(spark, data_dir)
    return statistics_plans.write_split_statistics(
        train_df, test_df, images_df, create_scratch_dir(spark, "statistics")
    )


def read_channel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each run's statistics file and resolve the run's normalization constants."""
    return statistics.resolve_channel_stats(
        read_table(spark, data_dir, "training_runs")
    )


def to_rgb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert grayscale, color and transparent images to three-channel RGB."""
    return transforms.to_rgb(read_image_table(spark, data_dir))


def resize_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resize each image to the network's input size and return its digest."""
    return transforms.resize(
        read_image_table(spark, data_dir), output=transforms.PIXEL_DIGEST
    )


def random_flip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flip each image horizontally with probability 0.5, independently in each of two epochs."""
    return transforms.random_flip(read_image_table(spark, data_dir), epochs=(0, 1))


def color_jitter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly adjust the brightness, contrast, saturation and hue of each image."""
    jittered_df = transforms.color_jitter(read_image_table(spark, data_dir))
    return jittered_df.select(
        "image_path", "height", "width", *JITTER_NAMES, "step_order", "pixels"
    )


def random_resized_crop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly crop each resized image, rescale it to the network's input size and return its digest."""
    return transforms.random_resized_crop(
        read_image_table(spark, data_dir), output=transforms.PIXEL_DIGEST
    )


def normalize_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each image to a channel-first tensor, normalized as pretrained networks expect."""
    return transforms.normalize(read_image_table(spark, data_dir))


def map_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a custom chain of transforms to each image: rotate 90 degrees clockwise, then invert."""
    return transforms.map_images(
        read_image_table(spark, data_dir), [lambda rgb: np.rot90(rgb, -1), np.invert]
    )


def preprocess_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each image's digest after evaluation preprocessing, normalized with the training images' statistics."""
    images_df = read_image_table(spark, data_dir)
    stats = statistics.ChannelStats.of(
        images.filter_by_path_prefix(images_df, TRAINING_FOLDER)
    )
    return transforms.preprocess_eval(images_df, stats, digest=True)


def preprocess_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training image's sampled augmentation parameters and digest for the first epoch."""
    images_df = _read_training_images(spark, data_dir)
    preprocessed_df = transforms.preprocess_train(
        images_df, statistics.ChannelStats.of(images_df), digest=True
    )
    return preprocessed_df.drop("mean_r", "mean_g", "mean_b")


def extract_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the frozen network over all images once, and store the features that heads are trained on."""
    table_path = create_scratch_dir(spark, "features")
    image_plans.extend_feature_table(
        read_image_table(spark, data_dir),
        _load_network(spark, data_dir).features,
        table_path,
    )
    return read_features(spark, table_path)


def batch_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the raw image files with the frozen network and return a probability per image and finding."""
    images_df = read_image_table(spark, data_dir)
    network = _load_network(spark, data_dir)
    scores_df = image_plans.write_image_scores(
        images_df, network.scores, create_scratch_dir(spark, "scores")
    )
    return inference.scores_to_long(scores_df, "image_path")
