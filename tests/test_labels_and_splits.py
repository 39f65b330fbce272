"""Tests for label policies, patient splits, epoch shuffling and batch assignment."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, format_string, lit

from rayfold.operators import labels, splits
from rayfold.operators.labels import LabelPolicy
from rayfold.queries import manifests, manifests_sql
from rayfold.schema import FINDINGS
from rayfold.sources.tables import read_tables
from tests.brute_force import rows_of
from tests.datasets import make_manifest_row
from tests.helpers import assert_same_rows, run_sql, table


def _make_patients_df(spark, n, n_partitions=4):
    return spark.range(n, numPartitions=n_partitions).select(
        format_string("patient%08d", "id").alias("patient")
    )


@pytest.mark.parametrize(
    ("policy", "expected"),
    [
        (LabelPolicy(), (0, 0.66, 0, 1, 2)),
        (LabelPolicy(0.33, 1), (0.33, 1, 0, 1, 2)),
        (LabelPolicy({"no_finding": 0.25}, {"edema": 0}), (0.25, 0.66, 0, 1, 2)),
    ],
)
def test_policy_replaces_only_blank_and_uncertain_labels(spark, policy, expected):
    manifest = table(
        spark, "train_manifest", [make_manifest_row("a/b/c", None, -1, 0, 1, 2)]
    )
    assert (
        labels.per_label_policy(manifest, policy).select(*FINDINGS[:5]).first()
        == expected
    )


def test_fill_blank_labels_preserves_metadata_and_avoids_integer_truncation(spark):
    manifest = table(spark, "train_manifest", [make_manifest_row("a/b/c")]).withColumns(
        {
            "age": lit(None).cast("int"),
            "edema": col("edema").cast("int"),
            "fracture": lit(None).cast("string"),
        }
    )
    assert labels.fill_blank_labels(manifest, 0.33).select(
        "age", "edema", "fracture"
    ).first() == (None, 0.33, 0.33)


@pytest.mark.parametrize("value", [1.5, -1, float("nan"), {"oedema": 0.5}])
def test_rejects_invalid_policy_value_or_unknown_finding(spark, value):
    with pytest.raises(ValueError, match="policy values|unknown findings"):
        labels.replace_uncertain_labels(table(spark, "train_manifest", []), value)


def test_loaded_policies_match_policy_table_results(spark, awkward_dir):
    manifest, policies = read_tables(
        spark, awkward_dir, "train_manifest", "label_policies"
    )
    applied = labels.apply_label_policies(manifest, policies)
    for name, policy in labels.load_policies(policies).items():
        expected = applied.filter(col("policy_name") == name).drop("policy_name")
        assert_same_rows(labels.per_label_policy(manifest, policy), expected)


def test_approx_patient_counts_are_exact_for_small_study(spark, data_dir):
    expected = run_sql(manifests_sql.EXACT_PATIENT_COUNTS, data_dir)
    assert_same_rows(manifests.approx_patient_counts(spark, data_dir), expected)


def test_approx_patient_counts_are_accurate_and_ignore_duplicates_and_order(spark):
    def estimate_counts(patients):
        manifest = patients.selectExpr(
            "'a/b/' || patient AS image_path", *(f"1D AS {name}" for name in FINDINGS)
        )
        return {
            row.n_patients for row in labels.approx_patient_counts(manifest).collect()
        }

    (baseline,) = estimate_counts(_make_patients_df(spark, 150_000, 1))
    assert baseline == pytest.approx(150_000, rel=0.05)
    assert estimate_counts(
        _make_patients_df(spark, 150_000, 7).union(_make_patients_df(spark, 90_000))
    ) == {baseline}


@pytest.mark.parametrize(
    "weights",
    [
        {"train": 0.75, "valid": 0.25},
        {"none": 0, "a": 6, "b": 3, "c": 1, "d": 0},
        {"a": 2},
    ],
)
def test_split_proportions_match_weights(spark, weights):
    n = 20_000
    sizes = dict(
        splits.assign_patient_splits(_make_patients_df(spark, n), weights)
        .groupBy("split")
        .count()
        .collect()
    )
    assert sizes.keys() == {name for name, weight in weights.items() if weight}
    for name, size in sizes.items():
        assert size / n == pytest.approx(
            weights[name] / sum(weights.values()), abs=2 / n**0.5
        )


def test_split_depends_only_on_seed_and_patient(spark):
    subset_splits = set(
        splits.assign_patient_splits(_make_patients_df(spark, 500, 2)).collect()
    )
    assert subset_splits <= set(
        splits.assign_patient_splits(_make_patients_df(spark, 2000, 7)).collect()
    )
    assert (
        len(
            subset_splits
            - set(
                splits.assign_patient_splits(
                    _make_patients_df(spark, 500), seed=1
                ).collect()
            )
        )
        > 100
    )


@pytest.mark.parametrize(
    "weights", [{}, {"a": 0}, {"a": 2, "b": -1}, {"a": float("nan")}]
)
def test_rejects_invalid_split_weights(spark, weights):
    with pytest.raises(ValueError, match="split weights"):
        splits.assign_patient_splits(_make_patients_df(spark, 1), weights)


def test_epochs_are_uncorrelated_permutations_of_manifest(spark, data_dir):
    path_counts = Counter(
        row["image_path"] for row in rows_of(data_dir, "train_manifest")
    )
    unique_paths = sorted(
        path for path, count in path_counts.items() if count == 1 and path is not None
    )
    shuffled_rows = manifests.shuffle_epochs(spark, data_dir).collect()
    orders = [range(len(unique_paths))]
    assert len(shuffled_rows) == 10 * path_counts.total()
    for epoch_no in range(10):
        epoch_rows = [row for row in shuffled_rows if row.epoch_no == epoch_no]
        assert sorted(row.position_no for row in epoch_rows) == list(
            range(path_counts.total())
        )
        assert Counter(row.image_path for row in epoch_rows) == path_counts
        positions = {row.image_path: row.position_no for row in epoch_rows}
        orders.append([positions[path] for path in unique_paths])
    for order_a, order_b in combinations(orders, 2):
        assert abs(np.corrcoef(order_a, order_b)[0, 1]) < 5 / len(unique_paths) ** 0.5


def test_batches_follow_first_epoch_and_only_train_drops_partial_batch(spark, data_dir):
    batches = manifests.assign_batches(spark, data_dir).collect()
    train, test = (
        {
            64 * row.batch_no + row.slot_no: row.image_path
            for row in batches
            if row.manifest == name
        }
        for name in ("train", "test")
    )
    epoch_rows = (
        manifests.shuffle_epochs(spark, data_dir).filter("epoch_no = 0").collect()
    )
    assert train == {
        row.position_no: row.image_path
        for row in epoch_rows
        if row.position_no < len(epoch_rows) // 64 * 64
    }
    assert sorted(test) == list(range(len(test)))
    assert Counter(test.values()) == Counter(
        row["image_path"] for row in rows_of(data_dir, "test_manifest")
    )
