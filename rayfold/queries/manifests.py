"""Queries for manifest ingestion and validation, label policies, splits and batching."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rayfold.defaults import EPOCHS, SPLIT_FILES
from rayfold.functions.paths import extract_group_key
from rayfold.operators import batching, labels, splits
from rayfold.operators.manifests import union_manifests
from rayfold.plans import preparation
from rayfold.runtime import create_scratch_dir
from rayfold.schema import MANIFEST_COLUMNS
from rayfold.sources import manifests
from rayfold.sources.tables import read_table, read_tables, get_table_path


def _read_raw_manifest(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a manifest with the schema stored in its files, for jobs that validate its columns."""
    return spark.read.parquet(get_table_path(data_dir, name))


def prepare_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve blank and uncertain labels, split by patient, and write the training and validation files."""
    manifest_df = _read_raw_manifest(spark, data_dir, "train_manifest")
    return preparation.write_prepared_splits(
        manifest_df, create_scratch_dir(spark, "splits")
    )


def load_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three split files, then load each by name as resolved paths and label vectors."""
    splits_dir = create_scratch_dir(spark, "splits")
    train_df, test_df = read_tables(spark, data_dir, "train_manifest", "test_manifest")
    preparation.write_prepared_splits(train_df, splits_dir, test=test_df)
    return reduce(
        DataFrame.unionByName,
        (
            manifests.load_split(spark, splits_dir, name)
            for name in SPLIT_FILES.values()
        ),
    )


def read_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw CSV deliveries into the typed manifest columns, quarantining the lines that do not fit."""
    lines_df = read_table(spark, data_dir, "manifest_lines")
    parsed_df = preparation.ingest_deliveries(
        lines_df, create_scratch_dir(spark, "deliveries")
    )
    return parsed_df.select("delivery_id", "line_no", "status", *MANIFEST_COLUMNS)


def validate_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and write out manifest rows with a missing patient, a duplicate path, or conflicting or invalid labels."""
    train_df, test_df = read_tables(spark, data_dir, "train_manifest", "test_manifest")
    return preparation.validate_manifests(
        train_df, test_df, create_scratch_dir(spark, "validation")
    )


def merge_manifest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrected and new rows into the prepared splits, preserving each patient's split assignment."""
    table_path = create_scratch_dir(spark, "prepared")
    manifest_df, lines_df = read_tables(
        spark, data_dir, "train_manifest", "manifest_lines"
    )
    preparation.create_prepared_table(manifest_df, table_path)
    return preparation.merge_into_prepared_table(lines_df, table_path).select(
        *MANIFEST_COLUMNS, "delivery_id", "split"
    )


def apply_label_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each policy for blank and uncertain values to the training labels."""
    return labels.apply_label_policies(
        *read_tables(spark, data_dir, "train_manifest", "label_policies")
    )


def labels_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the training labels to one row per image and finding, and categorize each raw label."""
    return labels.labels_to_long(read_table(spark, data_dir, "train_manifest"))


def policy_label_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class balance and soft target count for each label policy and finding."""
    return labels.policy_label_effects(
        *read_tables(spark, data_dir, "train_manifest", "label_policies")
    )


def approx_patient_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patient counts for each finding's positive, negative, uncertain and blank labels."""
    return labels.approx_patient_counts(read_table(spark, data_dir, "train_manifest"))


def split_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and split assignment for each patient."""
    return splits.assign_patient_splits(
        splits.count_rows_by_patient(read_table(spark, data_dir, "train_manifest"))
    )


def rows_for_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training rows whose patient is also in the test set (data leakage)."""
    train_df, test_df = read_tables(spark, data_dir, "train_manifest", "test_manifest")
    return splits.filter_by_patients(
        train_df, test_df.select(extract_group_key().alias("patient"))
    )


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, patients and batches in each split, and the unassigned rows."""
    return splits.split_sizes(
        *read_tables(spark, data_dir, "train_manifest", "test_manifest")
    )


def split_label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each finding's label distribution in the training and validation splits under the default policy."""
    return splits.split_label_distribution(
        read_table(spark, data_dir, "train_manifest")
    )


def shuffle_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the training rows into a different, reproducible order for each epoch."""
    return batching.shuffle_epochs(
        read_table(spark, data_dir, "train_manifest").select("image_path"),
        range(EPOCHS),
    )


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the rows of both manifests to shuffled batches, dropping an incomplete last batch for training only."""
    manifest_df = union_manifests(
        *read_tables(spark, data_dir, "train_manifest", "test_manifest")
    )
    batches_df = batching.assign_batches(
        manifest_df.select("manifest", "image_path"),
        drop_last=col("manifest") == "train",
        by=["manifest"],
    )
    return batches_df.select("manifest", "batch_no", "slot_no", "image_path")
