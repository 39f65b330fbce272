"""Test set evaluation: join scores to ground truth and compute threshold-based classification metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    lit,
    row_number,
    transform,
    when,
)

from rayfold.functions.labels import finding_name, pack_hard_labels, pack_labels
from rayfold.functions.scores import (
    f1_score,
    mean_loss,
    penalized_auc,
    hard_label_auc,
    threshold_scores,
)
from rayfold.functions.vectors import is_probability_vector
from rayfold.operators.images import require_status
from rayfold.operators.joins import cross_join_variants, skew_join
from rayfold.operators.ordered import latest_per_key
from rayfold.operators.tallies import compute_bounded_group_stats, explode_to_cells
from rayfold.schema import N_FINDINGS

SCORE_KEYS = ("run_id", "image_path")
SUBGROUP_ATTRIBUTES = ("sex", "frontal_lateral", "ap_pa")
THRESHOLD_PERCENTS = tuple(range(5, 100, 5))

# Maps each confusion matrix count to its (actual, predicted) labels.
CONFUSION_COUNTS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

_HARD_LABEL_EXPR = "IF(target IN (0, 1), int(target), NULL)"


def latest_scores(scores: DataFrame) -> DataFrame:
    """Return the latest row per run and image, even if it is malformed. Never falls back to an earlier row."""
    return latest_per_key(scores, SCORE_KEYS, "scored_at")


def pair_predictions(
    scores: DataFrame, manifest: DataFrame, strict: bool = False
) -> DataFrame:
    """Return each manifest row's `truth` and `predictions` per run, plus scored paths missing from the manifest.

    `status` is `paired`, `unscored`, `unlisted` or `bad_scores`. If `strict`, any status other than `paired` raises.
    """
    predictions = when(
        is_probability_vector("scores"), transform("scores", threshold_scores)
    )
    predictions_df = latest_scores(scores).select(
        *SCORE_KEYS, "scored_at", predictions.alias("predictions")
    )
    truth_df = manifest.select("image_path", pack_labels("double").alias("truth"))
    expected_df = cross_join_variants(truth_df, scores.select("run_id").distinct())
    listed_df = skew_join(
        expected_df,
        predictions_df,
        "image_path",
        "left",
        also_on=["run_id"],
        keys_from=manifest,
    ).selectExpr(
        *SCORE_KEYS,
        "CASE WHEN scored_at IS NULL THEN 'unscored' WHEN predictions IS NULL THEN 'bad_scores' ELSE 'paired' END"
        " AS status",
        "truth",
        "predictions",
    )
    unlisted_df = (
        scores.select(*SCORE_KEYS)
        .distinct()
        .join(manifest.select("image_path").distinct(), "image_path", "left_anti")
        .withColumn("status", lit("unlisted"))
    )
    pairs = listed_df.unionByName(unlisted_df, allowMissingColumns=True)
    if strict:
        require_status(pairs, "paired")
    return pairs


def join_ground_truth(
    scores: DataFrame, manifest: DataFrame, *attributes: str
) -> DataFrame:
    """Join well-formed scores to every manifest row with the same path, adding its hard labels as `targets`."""
    truth_df = manifest.select(
        "image_path", *attributes, pack_hard_labels().alias("targets")
    )
    return skew_join(
        truth_df, scores.filter(is_probability_vector("scores")), "image_path"
    )


def pad_missing_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Add a placeholder row of null targets and scores per group so that aggregates include empty groups."""
    null_array_expr = f"array_repeat(float(NULL), {N_FINDINGS})"
    placeholder_df = groups.selectExpr(
        "*", f"{null_array_expr} AS targets", f"{null_array_expr} AS scores"
    )
    return pairs.unionByName(placeholder_df, allowMissingColumns=True)


def build_evaluation_pairs(scores: DataFrame, manifest: DataFrame) -> DataFrame:
    """Build the `targets` and `scores` used to evaluate each run. Every run with any score row is included."""
    return pad_missing_groups(
        join_ground_truth(latest_scores(scores), manifest),
        scores.select("run_id").distinct(),
    )


def _confusion_count_aggregates() -> list[Column]:
    """Build the four confusion count aggregates from the `actual`, `predicted` and `weight` columns."""
    return [
        expr(
            f"sum(IF(actual = {actual} AND predicted = {predicted}, weight, 0)) AS {name}"
        )
        for name, (actual, predicted) in CONFUSION_COUNTS.items()
    ]


def confusion_counts(
    pairs: DataFrame, by: Sequence[str], weight: Column | int = 1
) -> DataFrame:
    """Compute `tn`, `fp`, `fn` and `tp` per group and `finding`, weighting each row by `weight`."""
    cells = explode_to_cells(pairs.withColumn("weight", lit(weight)), [*by, "weight"])
    return (
        cells.withColumns(
            {
                "actual": expr(_HARD_LABEL_EXPR),
                "predicted": threshold_scores(col("score")),
            }
        )
        .groupBy(*by, "finding_no")
        .agg(*_confusion_count_aggregates())
        .select(*by, finding_name(), *CONFUSION_COUNTS)
    )


def f1_per_label(counts: DataFrame) -> DataFrame:
    """Add `f1` to confusion counts."""
    return counts.withColumn("f1", f1_score())


def macro_f1(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add `f1` and `macro_f1` (its unweighted mean over the group's findings, including zeros) to confusion counts."""
    return f1_per_label(counts).withColumn(
        "macro_f1", avg("f1").over(Window.partitionBy(*by))
    )


def confusion_matrix(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Unpivot confusion counts into four (`actual`, `predicted`, `n`) rows per finding, including zero counts."""
    unpivot_expr = (
        "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, n)"
    )
    return counts.selectExpr(*by, "finding", unpivot_expr)


def normalized_confusion(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return `confusion_matrix` with `rate`, the count normalized by true class size (0 for an empty class)."""
    matrix_df = confusion_matrix(
        counts.selectExpr("*", "array(tn + fp, fn + tp) AS sizes"), [*by, "sizes"]
    )
    return matrix_df.selectExpr(
        "* EXCEPT (sizes)", "coalesce(try_divide(n, sizes[actual]), 0D) AS rate"
    )


def compute_finding_metrics(
    pairs: DataFrame, by: Sequence[str], max_group_size: int
) -> DataFrame:
    """Compute confusion counts, F1, loss and AUCs per group and finding. No group may exceed `max_group_size` rows."""
    return macro_f1(compute_bounded_group_stats(pairs, by, max_group_size), by).select(
        *by,
        finding_name(),
        "n",
        *CONFUSION_COUNTS,
        "f1",
        "macro_f1",
        mean_loss().alias("loss"),
        penalized_auc().alias("penalized_auc"),
        hard_label_auc().alias("auc"),
    )


def subgroup_metrics(
    scores: DataFrame,
    manifest: DataFrame,
    attributes: Sequence[str] = SUBGROUP_ATTRIBUTES,
) -> DataFrame:
    """Compute F1 and AUC per run and finding for each value of the given manifest attributes."""
    group_keys = ["run_id", "attribute_name", "attribute_value"]
    pairs = join_ground_truth(latest_scores(scores), manifest, *attributes).unpivot(
        ["run_id", "targets", "scores"],
        [col(name).cast("string").alias(name) for name in attributes],
        *group_keys[1:],
    )
    return (
        compute_bounded_group_stats(pairs, group_keys, manifest.count())
        .filter("n > 0")
        .select(
            *group_keys,
            finding_name(),
            "n",
            "n_positive",
            f1_score().alias("f1"),
            hard_label_auc().alias("auc"),
        )
    )


def threshold_sweep(
    pairs: DataFrame,
    by: Sequence[str],
    threshold_pcts: Sequence[int] = THRESHOLD_PERCENTS,
) -> DataFrame:
    """Compute confusion counts and F1 per threshold. `is_best` flags the highest F1, using the lowest threshold on ties.

    Cells are pre-aggregated by the highest threshold they exceed, so only those counts are exploded across
    thresholds.
    """
    group_keys = [*by, "finding_no"]
    threshold_pcts = sorted(set(threshold_pcts), reverse=True)
    when_clauses = " ".join(
        f"WHEN double(score) > {percent / 100!r}D THEN {percent}"
        for percent in threshold_pcts
    )
    counts = (
        explode_to_cells(pairs, by)
        .groupBy(
            *group_keys,
            expr(f"{_HARD_LABEL_EXPR} AS actual"),
            expr(
                f"CASE {when_clauses} ELSE {threshold_pcts[-1] - 1} END AS exceeded_pct"
            ),
        )
        .agg(count("*").alias("weight"))
        .selectExpr(
            "*",
            f"explode(array({', '.join(map(str, threshold_pcts))})) AS threshold_pct",
        )
        .selectExpr("*", "int(exceeded_pct >= threshold_pct) AS predicted")
        .groupBy(*group_keys, "threshold_pct")
        .agg(*_confusion_count_aggregates())
    )
    is_best = (
        row_number().over(
            Window.partitionBy(*group_keys).orderBy(desc("f1"), "threshold_pct")
        )
        == 1
    )
    return f1_per_label(counts).select(
        *by,
        finding_name(),
        "threshold_pct",
        *CONFUSION_COUNTS,
        "f1",
        is_best.alias("is_best"),
    )


def score_calibration(
    pairs: DataFrame, by: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Build a reliability table per group and finding: the mean score and positive rate of each equal-width bin.

    `brier` (mean squared error) and `calibration_error` (expected calibration error) are computed per group and
    finding and repeated on each of its bins. Only labels 0 and 1 are included, and empty bins are omitted.
    """
    group_keys = [*by, "finding_no"]
    group_window = f"OVER (PARTITION BY {', '.join(group_keys)})"
    return (
        explode_to_cells(pairs, by)
        .filter("target IN (0, 1)")
        .groupBy(
            *group_keys,
            expr(f"least(int(double(score) * {n_bins}), {n_bins - 1}) AS bin_no"),
        )
        .agg(
            expr("count(*) AS n"),
            expr("count_if(target = 1) AS n_positive"),
            expr("sum(double(score)) AS score_sum"),
            expr("sum(pow(double(score) - target, 2)) AS squared_errors"),
        )
        .select(
            *by,
            finding_name(),
            "bin_no",
            "n",
            "n_positive",
            expr("score_sum / n AS mean_score"),
            expr("n_positive / n AS positive_rate"),
            expr(
                f"sum(squared_errors) {group_window} / sum(n) {group_window} AS brier"
            ),
            expr(
                f"sum(abs(score_sum - n_positive)) {group_window} / sum(n) {group_window} AS calibration_error"
            ),
        )
    )
