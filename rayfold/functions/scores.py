"""Metric expressions over targets, scores and the aggregate counts from `rayfold.operators.tallies`."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, greatest, lit, log, when

from rayfold.kernels.metrics import LOG_FLOOR, THRESHOLD

# Round metrics to this many decimals before ranking, so floating-point summation order cannot break ties.
COMPARISON_DECIMALS = 9


def threshold_scores(score: Column) -> Column:
    """Return 1 if the score is above 0.5, else 0. A score of exactly 0.5 predicts 0."""
    return (score > THRESHOLD).cast("int")


def is_soft_label(target: Column) -> Column:
    """Check whether a target is a soft label (neither 0 nor 1)."""
    return (target != 0) & (target != 1)


def bce_loss(target: Column, score: Column) -> Column:
    """Compute the binary cross-entropy of a target-score pair, using soft targets as is."""
    target = target.cast("double")
    score = score.cast("double")

    def clamped_log(value: Column) -> Column:
        return when(value.isNotNull(), greatest(log(value), lit(LOG_FLOOR)))

    return -(target * clamped_log(score) + (1 - target) * clamped_log(1 - score))


def weighted_mean(value_col: str, weight_col: str) -> Column:
    """Aggregate the mean of `value_col` weighted by `weight_col`; null for empty input."""
    return expr(f"sum({value_col} * {weight_col}) / sum({weight_col})")


def round_for_ranking(metric: Column | str) -> Column:
    """Round a metric to the precision used for ranking."""
    return F.round(metric, COMPARISON_DECIMALS)


def f1_score() -> Column:
    """Compute positive-class F1 from `tp`, `fp` and `fn`; 0 where undefined."""
    return expr("coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0D)")


def mean_loss() -> Column:
    """Compute mean cross-entropy from aggregate counts; null if there are no samples."""
    return expr("try_divide(loss_sum, n)")


def hard_label_auc() -> Column:
    """Compute ROC AUC from aggregate counts, excluding soft targets; null unless both classes are present."""
    return expr("try_divide(wins, double(n_positive) * n_negative)")


def masked_auc() -> Column:
    """Compute ROC AUC from aggregate counts, treating each soft target as a false positive (target 0, score 1).

    Each such sample ties with positives that scored exactly 1 and outranks all other positives.
    """
    return expr(
        "try_divide(wins + positives_at_one / 2 * n_soft, double(n_positive) * (n_negative + n_soft))"
    )


def penalized_auc() -> Column:
    """Compute uncertainty-penalized AUC from aggregate counts; defined even if a class is absent, null if n is 0.

    Soft targets are masked as in `masked_auc`, and two sentinels are added to the n samples: a negative with
    score 1 and a positive with score 0. Each can at best tie. The resulting AUC is scaled by (n + 2) / n.
    """
    return expr(
        "try_divide(n + 2, n) * (wins + positives_at_one / 2 * (n_soft + 1) + negatives_at_zero / 2)"
        " / (double(n_positive + 1) * (n_negative + n_soft + 1))"
    )


def macro_auc() -> Column:
    """Aggregate the unweighted mean of the penalized AUC across a group's findings."""
    return avg(penalized_auc())
