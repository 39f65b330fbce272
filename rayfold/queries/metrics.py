"""Queries that compute evaluation metrics from stored outputs, training logs and test scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from rayfold.operators import comparison, history, passes, predictions, significance
from rayfold.operators.labels import DEFAULT_POLICY, load_policies
from rayfold.operators.splits import Preparation, prepare_splits
from rayfold.plans import evaluation
from rayfold.runtime import create_scratch_dir
from rayfold.sources.tables import read_table, read_tables

_BY_RUN = ["run_id"]


def _load_evaluation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions.build_evaluation_pairs(
        *read_tables(spark, data_dir, "test_scores", "test_manifest")
    )


def evaluate_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every pass's cross-entropy and batch-averaged, uncertainty-penalized AUC as a history table."""
    return evaluation.write_pass_history(
        read_table(spark, data_dir, "pass_outputs"), create_scratch_dir(spark, "passes")
    )


def loss_by_finding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pass's cross-entropy by finding and by target type (hard or soft)."""
    return passes.loss_by_finding(read_table(spark, data_dir, "pass_outputs"))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each pass and finding."""
    return passes.roc_auc(read_table(spark, data_dir, "pass_outputs"))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fast approximate ROC AUC for each pass and finding, with a guaranteed error bound."""
    return passes.approx_roc_auc(read_table(spark, data_dir, "pass_outputs"))


def masking_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drop in each finding's AUC when soft targets count as confident misclassifications."""
    return passes.masking_penalty(read_table(spark, data_dir, "pass_outputs"))


def auc_lower_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the uncertainty-penalized AUC for each batch and finding."""
    return passes.auc_lower_bound(read_table(spark, data_dir, "pass_outputs"))


def penalized_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's inputs to the penalized AUC, with soft targets masked and the two sentinels added."""
    return passes.penalized_cells(read_table(spark, data_dir, "pass_outputs"))


def batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-batch loss and mean AUC from stored outputs."""
    return passes.batch_metrics(read_table(spark, data_dir, "pass_outputs"))


def batch_auc_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference between the batch-averaged AUC and the same metric over the full pass."""
    return passes.batch_auc_gap(read_table(spark, data_dir, "pass_outputs"))


def check_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which runs' training loss became NaN and the first batch where it did."""
    return history.check_divergence(
        *read_tables(spark, data_dir, "training_runs", "batch_log", "pass_outputs")
    )


def running_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running means of loss and AUC within each pass, weighted by batch size."""
    return history.running_weighted_mean(read_table(spark, data_dir, "batch_log"))


def running_finding_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unweighted running mean of each finding's AUC during the validation passes."""
    return history.running_label_auc(read_table(spark, data_dir, "batch_log"))


def progress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report current and running metrics at every tenth batch of each pass."""
    return history.progress_report(read_table(spark, data_dir, "batch_log"))


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's training and validation loss and AUC by epoch."""
    return history.learning_curves(read_table(spark, data_dir, "batch_log"))


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each run's best epoch by validation AUC."""
    return history.best_epoch(read_table(spark, data_dir, "batch_log"))


def pair_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each run's binary predictions to the ground truth, including unmatched rows."""
    return predictions.pair_predictions(
        *read_tables(spark, data_dir, "test_scores", "test_manifest")
    )


def evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's test loss and batch-averaged AUC, using shuffled batches as in validation.

    All scored manifest rows are included; a label other than 0 or 1 excludes only that finding for that row.
    """
    scores_df, manifest_df = read_tables(
        spark, data_dir, "test_scores", "test_manifest"
    )
    pairs_df = predictions.join_ground_truth(
        predictions.latest_scores(scores_df), manifest_df
    )
    return passes.evaluate(pairs_df.drop("scored_at"), _BY_RUN)


def f1_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's per-finding and macro-averaged test F1."""
    counts_df = predictions.confusion_counts(
        _load_evaluation_pairs(spark, data_dir), _BY_RUN
    )
    return predictions.macro_f1(counts_df, _BY_RUN).select(
        "run_id",
        "finding",
        expr("tn + fp + fn + tp AS n"),
        "tp",
        "fp",
        "fn",
        "f1",
        "macro_f1",
    )


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's test confusion matrix per finding, as raw counts and normalized by true class."""
    counts_df = predictions.confusion_counts(
        _load_evaluation_pairs(spark, data_dir), _BY_RUN
    )
    return predictions.normalized_confusion(counts_df, _BY_RUN)


def subgroup_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test F1 and AUC by sex, view and projection."""
    return predictions.subgroup_metrics(
        *read_tables(spark, data_dir, "test_scores", "test_manifest")
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each finding's test errors and F1 across decision thresholds."""
    return predictions.threshold_sweep(_load_evaluation_pairs(spark, data_dir), _BY_RUN)


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's predicted probabilities with the observed test frequencies in ten score bins."""
    bins_df = predictions.score_calibration(
        _load_evaluation_pairs(spark, data_dir), _BY_RUN
    )
    policies_df = read_table(spark, data_dir, "training_runs").select(
        "run_id", "policy_name"
    )
    return bins_df.join(policies_df, "run_id", "left").select(
        *policies_df.columns, *bins_df.columns[1:]
    )


def policy_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each finding's test AUC difference (alternative policy minus default) with a 95% confidence interval."""
    tables = read_tables(
        spark, data_dir, "test_scores", "test_manifest", "training_runs"
    )
    return significance.policy_significance(*tables)


def compare_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the label policies by test performance for each architecture."""
    return comparison.compare_policies(
        *read_tables(spark, data_dir, "test_scores", "test_manifest", "training_runs")
    )


def best_policy_per_finding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the label policy with the highest test AUC for each finding."""
    tables = read_tables(
        spark,
        data_dir,
        "test_scores",
        "test_manifest",
        "training_runs",
        "label_policies",
    )
    return comparison.best_policy_per_finding(*tables)


def per_label_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the splits for the next training run using the best label policy for each finding."""
    best_policies_df = best_policy_per_finding(spark, data_dir).withColumn(
        "policy_name", lit("mixed")
    )
    policy = load_policies(best_policies_df).get("mixed", DEFAULT_POLICY)
    return prepare_splits(
        read_table(spark, data_dir, "train_manifest"), Preparation(policy)
    )


def select_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each policy's best run and epoch using validation data only, and report that run's test F1."""
    tables = read_tables(
        spark, data_dir, "pass_outputs", "training_runs", "test_scores", "test_manifest"
    )
    return comparison.select_and_test(*tables)


def export_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each run's test probabilities as CSV files, and read them back."""
    export_dir = create_scratch_dir(spark, "export")
    evaluation.export_predictions(
        read_table(spark, data_dir, "test_scores"), export_dir
    )
    return evaluation.read_export(spark, export_dir)
