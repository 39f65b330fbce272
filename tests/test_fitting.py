"""Tests for exact fitting of linear heads against a single-node reference and MLlib."""

from itertools import product

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from rayfold.operators import fitting
from rayfold.operators.history import DivergenceError
from rayfold.plans import fitting as plans
from rayfold.schema import FINDINGS
from rayfold.sources import files
from rayfold.sources.tables import read_table, read_tables
from tests import brute_force


@pytest.fixture
def examples(spark, awkward_dir):
    return fitting.build_training_examples(
        *read_tables(spark, awkward_dir, "train_manifest", "image_features")
    )


def _compute_losses(head, inputs, targets):
    return brute_force.cross_entropy(
        targets, brute_force.sigmoid(inputs @ head.T)
    ).mean(axis=0)


def test_nan_loss_raises_divergence_error(examples, tmp_path):
    with pytest.raises(DivergenceError):
        plans.fit_head(examples, str(tmp_path), rate=float("nan"))
    assert not list(tmp_path.iterdir())


def test_resume_ignores_partially_written_checkpoint(
    spark, examples, tmp_path, monkeypatch
):
    def fail_on_third_checkpoint(session, path, value, original_write=files.write_json):
        if "/checkpoints/0000000002-" in path:
            files.write_bytes(session, path, b"[2, 1, ")
            raise InterruptedError
        original_write(session, path, value)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_json", fail_on_third_checkpoint)
        plans.fit_with_checkpoints(examples, f"{tmp_path}/broken", epochs=4)
    resumed = plans.fit_with_checkpoints(examples, f"{tmp_path}/broken", epochs=4)
    uninterrupted = plans.fit_with_checkpoints(
        examples, f"{tmp_path}/unbroken", epochs=4
    )

    assert [row.attempt for row in resumed.collect()] == [1, 1, 2, 2]
    assert resumed.drop("attempt").collect() == uninterrupted.drop("attempt").collect()
    assert (
        plans.fit_with_checkpoints(examples, f"{tmp_path}/broken", epochs=4).collect()
        == resumed.collect()
    )
    with pytest.raises(ValueError, match="was started with"):
        plans.fit_with_checkpoints(examples, f"{tmp_path}/broken", rate=0.5)


def test_converged_head_matches_mllib(spark, awkward_dir, examples):
    inputs, targets = brute_force.examples(awkward_dir)
    # MLlib only accepts hard labels and ignores constant columns, so expand each example into a weighted
    # positive and negative row, plus their sign-flipped counterparts, which have the same loss.
    weighted_rows = [
        (
            Vectors.dense(sign * x),
            int((sign > 0) == is_positive),
            float(y if is_positive else 1 - y),
        )
        for x, y in zip(inputs, targets[:, 0])
        for sign, is_positive in product((1, -1), (True, False))
    ]
    estimator = LogisticRegression(
        regParam=0.1,
        fitIntercept=False,
        standardization=False,
        weightCol="weight",
        tol=1e-10,
    )
    expected = estimator.fit(
        spark.createDataFrame(weighted_rows, ["features", "label", "weight"])
    ).coefficients.toArray()
    row = fitting.fit_to_optimum(examples, weight_decay=0.1).first()
    np.testing.assert_allclose([*row.weights, row.bias], expected, atol=1e-3)
