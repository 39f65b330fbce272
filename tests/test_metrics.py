"""Known-value and edge-case tests for the evaluation metrics and the evaluation job outputs."""

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit, sequence

from rayfold.functions import scores as formulas
from rayfold.operators import history, passes, predictions, significance, tallies
from rayfold.queries import metrics, metrics_sql
from rayfold.runtime import create_local_df
from rayfold.sources.tables import read_table, read_tables
from tests import brute_force
from tests.datasets import NAN, make_manifest_row, timestamp_at
from tests.helpers import (
    assert_close,
    assert_same_rows,
    get_physical_plan,
    run_sql,
    table,
)

VECTORS_SCHEMA = "group_no int, targets array<double>, scores array<double>"

# Each case is (targets, scores, expected hard-label AUC, expected penalized AUC).
KNOWN_AUCS = [
    ([0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8], 0.75, 0.5),
    ([0, 0, 1, 1], [0.1, 0.2, 0.8, 0.9], 1.0, 2 / 3),
    ([0, 0, 1, 1], [0, 0, 1, 1], 1.0, 1.0),
    ([0, 0, 1, 1], [0.5, 0.5, 0.5, 0.5], 0.5, 1 / 3),
    ([0, 0, 0, 0], [0.1, 0.2, 0.3, 0.4], None, 0.0),
    ([0, 0.66, 1, 1], [0.1, 0.2, 0.8, 0.9], 1.0, 1 / 3),
    ([0, 1, 1, 1], [1, 1, 1, 1], 0.5, 0.5625),
    ([0, 1], [-0.0, 0.0], 0.5, 0.5),
]


@pytest.mark.usefixtures("cluster_like")
@pytest.mark.parametrize("is_large", [False, True])
def test_known_aucs(spark, is_large):
    rows = [
        (i, [float(y)], [float(p)])
        for i, case in enumerate(KNOWN_AUCS)
        for y, p in zip(*case[:2])
    ]
    group_stats = tallies.compute_group_stats(
        spark.createDataFrame(rows, VECTORS_SCHEMA), ["group_no"], is_large
    ).orderBy("group_no")
    aucs = group_stats.select(
        formulas.hard_label_auc(), formulas.penalized_auc()
    ).collect()
    for row, case in zip(aucs, KNOWN_AUCS, strict=True):
        assert_close(row, case[2:])


@pytest.mark.usefixtures("cluster_like")
def test_tied_scores_are_ranked_exactly_across_partitions(spark):
    df = spark.range(6000, numPartitions=12).selectExpr(
        "IF(id % 10 = 0, 1, NULL) AS group_no",
        "array(element_at(array(0D, 1D, 1D, 0.66D, NULL), pmod(hash(id), 5) + 1)) AS targets",
        "array(IF(id % 7 < 5, 0.5, pmod(hash(id, 1), 100) / 99)) AS scores",
    )
    assert_same_rows(
        tallies.compute_group_stats(df, ["group_no"], True),
        tallies.compute_group_stats(df, ["group_no"], False),
    )


def test_ranking_findings_in_chunks_matches_distributed_ranking(spark):
    vector_template = "transform(sequence(1, 14), finding -> {})"
    df = spark.range(20_000).selectExpr(
        "0 AS group_no",
        vector_template.format("pmod(hash(id, finding), 3) / 2") + " AS targets",
        vector_template.format("pmod(hash(finding, id), 1001) / 1000") + " AS scores",
    )
    assert_same_rows(
        tallies.compute_group_stats(df, ["group_no"], False),
        tallies.compute_group_stats(df, ["group_no"], True),
    )


@pytest.mark.parametrize(
    ("target", "score", "loss"),
    [
        (0.66, 0.8, 0.6944836341),
        (1.0, 0.0, 100.0),
        (0.0, 0.0, 0.0),
        (1.0, None, None),
        (1.0, NAN, NAN),
    ],
)
def test_known_losses(spark, target, score, loss):
    assert_close(
        spark.range(1).select(formulas.bce_loss(lit(target), lit(score))).first(),
        [loss],
    )


def test_approx_auc_has_tight_error_bound(spark, data_dir):
    exact_aucs = {
        tuple(row.values())[:6]: row["auc"]
        for row in run_sql(metrics_sql.ROC_AUC, data_dir).to_pylist()
    }
    outputs = passes.get_valid_outputs(read_table(spark, data_dir, "pass_outputs"))
    outputs_by_pass = outputs.toPandas().groupby(["run_id", "epoch_no", "phase"])
    vectors = {
        key: (np.stack(group["targets"]), np.stack(group["scores"]))
        for key, group in outputs_by_pass
    }
    for row in metrics.approx_roc_auc(spark, data_dir).collect():
        exact_auc = exact_aucs.pop(row[:6])
        if exact_auc is None:
            assert row.auc is None and row.error_bound is None
            continue
        targets, scores = (
            matrix[:, brute_force.FINDINGS.index(row.finding)]
            for matrix in vectors[row[:3]]
        )
        near_tie_fraction = np.mean(
            abs(scores[targets == 1][:, None] - scores[targets == 0]) <= 0.001
        )
        assert (
            abs(row.auc - exact_auc) <= row.error_bound <= 0.001 + near_tie_fraction / 2
        )
    assert not exact_aucs


def test_approx_auc_ignores_duplicate_rows(spark, study_dir):
    outputs = read_table(spark, study_dir, "pass_outputs")
    single_row = spark.createDataFrame(
        outputs.where(passes.is_well_formed()).limit(1).toArrow()
    )
    duplicates = single_row.withColumn(
        "copy_no", explode(sequence(lit(0), lit(tallies.MAX_TASK_ROWS)))
    )
    estimate = passes.approx_roc_auc(outputs)
    assert "Arrow" not in get_physical_plan(estimate)
    assert_same_rows(
        passes.approx_roc_auc(outputs.unionByName(duplicates.drop("copy_no"))), estimate
    )


def test_runs_with_same_ranking_have_same_auc(spark):
    rng = np.random.default_rng(0)
    images = [
        (str(i), rng.choice([0.0, 1.0, None], 14).tolist(), rng.random(14))
        for i in range(150)
    ]
    rows = [
        (path, i, targets, (scores**i).tolist())
        for path, targets, scores in images * 2
        for i in (1, 2, 3)
    ]
    results = passes.evaluate(
        spark.createDataFrame(rows, f"image_path string, {VECTORS_SCHEMA}"),
        ["group_no"],
    ).collect()
    assert (
        len({(row.n_rows, row.auc) for row in results}) == 1
        and results[0].n_rows == 300
    )


def test_paired_auc_confidence_interval_matches_known_values(spark):
    samples = [
        (1, 0.9, 0.9),
        (1, 0.4, 0.8),
        (1, 0.0, 0.5),
        (0, 0.4, 0.5),
        (0, 0.0, 0.0),
        (None, 0.7, 0.1),
    ]
    rows = [
        (1, [target] * 14, [score] * 14, [baseline] * 14)
        for target, baseline, score in samples
    ]
    pairs = create_local_df(
        spark, rows, f"{VECTORS_SCHEMA}, baseline_scores array<double>"
    )
    groups = create_local_df(spark, [(1,), (2,)], "group_no int")
    populated_group, empty_group = sorted(
        significance.paired_auc_difference(pairs, groups)
        .where("finding = 'edema'")
        .collect()
    )
    std_error = np.sqrt(
        np.var([0, 1 / 4, 1 / 2], ddof=1) / 3 + np.var([1 / 3, 1 / 6], ddof=1) / 2
    )
    assert_close(
        populated_group[2:],
        (
            3,
            2,
            2 / 3,
            11 / 12,
            std_error,
            1 / 4 - 1.96 * std_error,
            1 / 4 + 1.96 * std_error,
        ),
    )
    assert empty_group[2:] == (0, 0, *[None] * 5)


@pytest.mark.parametrize("block_cells", [3, 1000])
def test_paired_auc_handles_ties_duplicates_and_null_groups(
    spark, monkeypatch, block_cells
):
    monkeypatch.setattr(significance, "MAX_BLOCK_CELLS", block_cells)
    rng = np.random.default_rng(0)
    score_values = [-0.0, 0.0, 1e-300, 0.25, 0.5, 0.5, 0.5, 0.501, 0.502, 1.0]
    samples = np.column_stack(
        [rng.integers(2, size=60), rng.choice(score_values, (60, 2))]
    )
    samples = np.vstack(
        [samples, [[1, 0.7, 0.1], [0, 0.701, 0.1]], *[samples[:1]] * 20]
    )
    rows = [
        (group_no, [target] * 14, [score] * 14, [baseline] * 14)
        for target, baseline, score in samples.tolist()
        for group_no in (1, None)
    ]
    pairs = create_local_df(
        spark, rows, f"{VECTORS_SCHEMA}, baseline_scores array<double>"
    )
    results = significance.paired_auc_difference(
        pairs, create_local_df(spark, [(1,), (1,), (None,)], "group_no int")
    )
    null_group, populated_group = (
        results.where("finding = 'edema'").orderBy("group_no").collect()
    )

    positives, negatives = (samples[samples[:, 0] == target, 1:] for target in (1, 0))
    concordance = (np.sign(positives[:, None] - negatives) + 1) / 2
    deltas = concordance[..., 1] - concordance[..., 0]
    std_error = np.sqrt(
        deltas.mean(1).var(ddof=1) / len(positives)
        + deltas.mean(0).var(ddof=1) / len(negatives)
    )
    assert_close(
        populated_group[2:7],
        (len(positives), len(negatives), *concordance.mean((0, 1)), std_error),
    )
    assert null_group[2:] == (0, 0, *[None] * 5)


def test_policy_significance_with_oversized_blocks_matches_sql(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(significance, "MAX_BLOCK_CELLS", 3)
    expected = run_sql(metrics_sql.POLICY_SIGNIFICANCE, awkward_dir)
    assert_same_rows(metrics.policy_significance(spark, awkward_dir), expected)


@pytest.mark.parametrize(
    ("aucs", "expected"),
    [
        ([0.6, 0.7, 0.7, NAN], [(1, 2)]),
        ([0.6, 0.6 + 1e-12, 0.5], [(0, 1)]),
        ([0.0, 0.0], []),
        ([None, 0.2, 0.1, 0.3], [(3, 2)]),
    ],
)
def test_best_epoch_requires_strict_improvement(spark, aucs, expected):
    entries = [
        (1, epoch_no, "valid", 0, 64, 0.5, auc, None, timestamp_at(epoch_no))
        for epoch_no, auc in enumerate(aucs)
    ]
    log = table(spark, "batch_log", entries)
    assert history.best_epoch(log).select("epoch_no", "n_saves").collect() == expected


def test_running_mean_is_size_weighted_overall_and_unweighted_per_finding(spark):
    entries = [
        (1, 0, "valid", batch_no, n, x, x, [x] * 14, timestamp_at(-batch_no))
        for batch_no, n, x in [(0, 64, 1), (5, 16, 0)]
    ]
    log = table(spark, "batch_log", entries)
    assert (
        history.running_weighted_mean(log).where("batch_no = 5").first().running_auc
        == 0.8
    )
    assert (
        history.running_label_auc(log).where("batch_no = 5").first().running_auc == 0.5
    )


def test_divergence_error_includes_run_id(spark, awkward_dir):
    runs, log, outputs = read_tables(
        spark, awkward_dir, "training_runs", "batch_log", "pass_outputs"
    )
    history.check_divergence(runs.where("run_id > 5"), log, outputs, fail=True)
    with pytest.raises(
        history.DivergenceError, match="run 5 diverged in epoch 0, batch 0"
    ):
        history.check_divergence(runs.where("run_id >= 5"), log, outputs, fail=True)


def test_strict_pairing_fails_on_unscored_image(spark):
    scores = table(spark, "test_scores", [(1, "a", [0.5, 0.51] * 7, timestamp_at(0))])
    manifest = table(
        spark, "test_manifest", [make_manifest_row("a"), make_manifest_row("b")]
    )
    (row,) = predictions.pair_predictions(
        scores, manifest.where("image_path = 'a'"), strict=True
    ).collect()
    assert row.predictions == [0, 1] * 7
    with pytest.raises(ValueError, match="image b is unscored"):
        predictions.pair_predictions(scores, manifest, strict=True).collect()
