"""Compare label policies to find which one produces the best model.

The large tables are first aggregated to a few metrics per run, so the joins and rankings here have small inputs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, count, rank, row_number, when

from rayfold.defaults import BLANK_VALUE, UNCERTAIN_VALUE
from rayfold.functions.scores import round_for_ranking, f1_score
from rayfold.operators.passes import evaluate_passes
from rayfold.operators.predictions import (
    confusion_counts,
    compute_finding_metrics,
    build_evaluation_pairs,
)


def _build_run_reports(scores: DataFrame, manifest: DataFrame) -> DataFrame:
    return compute_finding_metrics(
        build_evaluation_pairs(scores, manifest), ["run_id"], manifest.count()
    )


def compare_policies(
    scores: DataFrame, manifest: DataFrame, runs: DataFrame
) -> DataFrame:
    """Average each policy's test F1 and AUC over findings and then runs, and rank by AUC within each architecture."""
    auc_window = Window.partitionBy("architecture").orderBy(
        round_for_ranking("macro_auc").desc_nulls_last()
    )
    return (
        _build_run_reports(scores, manifest)
        .groupBy("run_id")
        .agg(avg("f1").alias("f1"), avg("auc").alias("auc"))
        .join(runs, "run_id")
        .groupBy("architecture", "policy_name")
        .agg(
            count("*").alias("n_runs"),
            avg("f1").alias("macro_f1"),
            avg("auc").alias("macro_auc"),
        )
        .withColumn(
            "auc_rank", when(col("macro_auc").isNotNull(), rank().over(auc_window))
        )
    )


def best_policy_per_finding(
    scores: DataFrame, manifest: DataFrame, runs: DataFrame, policies: DataFrame
) -> DataFrame:
    """Return the policy with the highest mean test AUC for each finding, along with its label values.

    The result can be used as a mixed policy for the next run.
    """
    auc_window = Window.partitionBy("finding").orderBy(
        round_for_ranking("mean_auc").desc(), "policy_name"
    )
    return (
        _build_run_reports(scores, manifest)
        .filter("auc IS NOT NULL")
        .join(runs, "run_id")
        .groupBy("finding", "policy_name")
        .agg(count("*").alias("n_runs"), avg("auc").alias("mean_auc"))
        .withColumn("place", row_number().over(auc_window))
        .filter("place = 1")
        .join(policies, ["finding", "policy_name"], "left")
        .fillna({"blank_value": BLANK_VALUE, "uncertain_value": UNCERTAIN_VALUE})
        .select(
            "finding",
            "policy_name",
            "n_runs",
            "mean_auc",
            "blank_value",
            "uncertain_value",
        )
    )


def select_and_test(
    outputs: DataFrame, runs: DataFrame, scores: DataFrame, manifest: DataFrame
) -> DataFrame:
    """Select each policy's best tested run and epoch by validation AUC only, then report that run's test F1."""
    test_metrics = (
        confusion_counts(build_evaluation_pairs(scores, manifest), ["run_id"])
        .groupBy("run_id")
        .agg(avg(f1_score()).alias("test_macro_f1"))
    )
    policy_window = Window.partitionBy("policy_name")
    return (
        evaluate_passes(outputs.filter("phase = 'valid'"))
        .filter("auc > 0")
        .join(test_metrics, "run_id")
        .join(runs, "run_id")
        .withColumns(
            {
                "n_candidates": count("*").over(policy_window),
                "place": row_number().over(
                    policy_window.orderBy(
                        round_for_ranking("auc").desc(), "run_id", "epoch_no"
                    )
                ),
            }
        )
        .filter("place = 1")
        .selectExpr(
            "policy_name",
            "n_candidates",
            "run_id",
            "epoch_no",
            "auc AS valid_auc",
            "loss AS valid_loss",
            "test_macro_f1",
        )
    )
