"""Loss and ranking counts for groups that fit in a single task. Samples are along the last axis.

A target is 1, 0, a soft label (any value in between) or NaN, which excludes the sample.
"""

import numpy as np

# A score is a positive prediction only if it is strictly above this threshold.
THRESHOLD = 0.5

# Lower bound on log terms in the cross-entropy, so a fully confident error has a loss of 100 instead of infinity.
LOG_FLOOR = -100.0


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits of any magnitude to probabilities in [0, 1]."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-logits))


def cross_entropy(targets: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Compute element-wise binary cross-entropy in double precision."""
    targets = np.asarray(targets, np.float64)
    scores = np.asarray(scores, np.float64)
    with np.errstate(divide="ignore"):
        log_prob_pos = np.maximum(np.log(scores), LOG_FLOOR)
        log_prob_neg = np.maximum(np.log(1 - scores), LOG_FLOOR)
    return -(targets * log_prob_pos + (1 - targets) * log_prob_neg)


def tally(targets: np.ndarray, scores: np.ndarray) -> dict[str, np.ndarray]:
    """Compute the aggregate counts needed for loss, F1 and all AUC variants; see `rayfold.operators.tallies`."""
    order = np.argsort(scores, axis=-1)
    targets = np.take_along_axis(targets, order, -1)
    scores = np.take_along_axis(scores, order, -1)
    is_positive = targets == 1
    is_negative = targets == 0
    n_positive = is_positive.sum(-1)
    n_negative = is_negative.sum(-1)
    score_increases = scores[..., 1:] > scores[..., :-1]

    def count_ordered_pairs(
        higher_mask: np.ndarray, lower_mask: np.ndarray
    ) -> np.ndarray:
        n_strictly_below = np.maximum.accumulate(
            lower_mask[..., :-1].cumsum(-1) * score_increases, axis=-1
        )
        return (higher_mask[..., 1:] * n_strictly_below).sum(-1)

    net_concordant = count_ordered_pairs(
        is_positive, is_negative
    ) - count_ordered_pairs(is_negative, is_positive)
    predicted_positive = scores > THRESHOLD
    return {
        "n_positive": n_positive,
        "n_negative": n_negative,
        "n_soft": (~np.isnan(targets)).sum(-1) - n_positive - n_negative,
        "tp": (is_positive & predicted_positive).sum(-1),
        "fp": (is_negative & predicted_positive).sum(-1),
        "positives_at_one": (is_positive & (scores == 1)).sum(-1),
        "negatives_at_zero": (is_negative & (scores == 0)).sum(-1),
        "loss_sum": np.where(np.isnan(targets), 0, cross_entropy(targets, scores)).sum(
            -1
        ),
        "wins": (n_positive * n_negative + net_concordant) / 2,
    }


def penalized_auc(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Compute the AUC defined by `rayfold.functions.scores.penalized_auc`; NaN if there are no samples."""
    n = counts["n_positive"] + counts["n_negative"] + counts["n_soft"]
    n_ties = (
        counts["positives_at_one"] * (counts["n_soft"] + 1)
        + counts["negatives_at_zero"]
    )
    n_pairs = (counts["n_positive"] + 1) * (n - counts["n_positive"] + 1)
    return (n + 2) / np.where(n, n, np.nan) * (counts["wins"] + n_ties / 2) / n_pairs
