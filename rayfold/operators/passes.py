"""Loss and AUC for training and validation passes, computed from each run's stored targets and scores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, when

from rayfold.defaults import BATCH_SIZE, SEED
from rayfold.functions.labels import finding_name
from rayfold.functions.scores import (
    bce_loss,
    is_soft_label,
    macro_auc,
    masked_auc,
    mean_loss,
    penalized_auc,
    hard_label_auc,
    weighted_mean,
)
from rayfold.functions.vectors import is_probability_vector
from rayfold.operators.batching import assign_batches
from rayfold.operators.tallies import (
    build_large_group_predicate,
    evaluate_batches,
    compute_batch_stats,
    compute_group_stats,
    explode_to_cells,
)
from rayfold.runtime import default_partition_count
from rayfold.schema import BATCH_KEYS, PASS_KEYS, SLOT_KEYS

# With this many bins, scores in the same bin differ by less than 0.001.
HISTOGRAM_BINS = 1024

# Added to error bounds to allow for floating-point error.
_FLOAT_TOLERANCE = 1e-12

# The unique key of a row within a pass, and a hash that groups rows into blocks of at most 2**17.
_ROW_KEYS = ("batch_no", "slot_no")
_ROW_BLOCK_HASH = "hash(shiftright(batch_no, 11), shiftright(slot_no, 6))"


def is_well_formed() -> Column:
    """Check that `targets` and `scores` each contain one value in [0, 1] per finding."""
    return is_probability_vector("targets") & is_probability_vector("scores")


def get_valid_outputs(outputs: DataFrame) -> DataFrame:
    """Return the well-formed rows, deduplicated by slot."""
    return (
        outputs.filter(is_well_formed())
        .select(*SLOT_KEYS, "targets", "scores")
        .dropDuplicates(list(SLOT_KEYS))
    )


def _compute_pass_stats(outputs: DataFrame) -> DataFrame:
    return compute_group_stats(
        outputs.filter(is_well_formed()),
        PASS_KEYS,
        build_large_group_predicate(outputs, PASS_KEYS),
        _ROW_KEYS,
    )


def _compute_batch_stats(outputs: DataFrame) -> DataFrame:
    return compute_batch_stats(outputs.filter(is_well_formed()), BATCH_KEYS)


def auc_lower_bound(outputs: DataFrame) -> DataFrame:
    """Compute the uncertainty-penalized AUC per batch and finding."""
    return _compute_batch_stats(outputs).select(
        *BATCH_KEYS,
        finding_name(),
        "n",
        col("n_soft").alias("n_masked"),
        penalized_auc().alias("auc"),
    )


def mask_uncertain(cells: DataFrame) -> DataFrame:
    """Mask soft-label cells as worst-case false positives (`target` 0, `score` 1) and flag them in `origin`."""
    is_soft = is_soft_label(col("target"))
    return cells.withColumns(
        {
            "target": when(is_soft, 0.0).otherwise(col("target")),
            "score": when(is_soft, 1.0).otherwise(col("score")),
            "origin": when(is_soft, "masked").otherwise("observed"),
        }
    )


def pad_sentinels(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a negative with score 1 and a positive with score 0 to each group so that both classes are present."""
    sentinel_expr = (
        "stack(2, 0D, 1D, 'sentinel', 1D, 0D, 'sentinel') AS (target, score, origin)"
    )
    return cells.unionByName(
        cells.select(*keys).distinct().selectExpr("*", sentinel_expr),
        allowMissingColumns=True,
    )


def penalized_cells(outputs: DataFrame) -> DataFrame:
    """Return the masked and padded cells underlying each batch's penalized AUC, for inspection or ROC plots.

    The metrics themselves use closed-form expressions and never materialize these rows.
    """
    masked_df = mask_uncertain(explode_to_cells(get_valid_outputs(outputs), SLOT_KEYS))
    padded_df = pad_sentinels(masked_df, [*BATCH_KEYS, "finding_no"])
    return padded_df.select(*SLOT_KEYS, finding_name(), "target", "score", "origin")


def batch_metrics(outputs: DataFrame, by: Sequence[str] = PASS_KEYS) -> DataFrame:
    """Compute each batch's size, loss and penalized AUC, macro-averaged over findings."""
    batch_keys = [*by, "batch_no"]
    return (
        compute_batch_stats(outputs.filter(is_well_formed()), batch_keys)
        .groupBy(*batch_keys)
        .agg(
            F.max("n").alias("batch_size"),
            avg(mean_loss()).alias("loss"),
            macro_auc().alias("auc"),
        )
    )


def merge_pass_metrics(
    partial_metrics: DataFrame, by: Sequence[str] = PASS_KEYS
) -> DataFrame:
    """Merge partial metrics per pass, weighted by row count. Negative counts retract a partial result."""
    return partial_metrics.groupBy(*by).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_batches").alias("n_batches"),
        weighted_mean("loss", "n_rows").alias("loss"),
        weighted_mean("auc", "n_rows").alias("auc"),
    )


def epoch_metrics(batches: DataFrame, by: Sequence[str] = PASS_KEYS) -> DataFrame:
    """Aggregate batch loss and AUC per pass, weighted by batch size."""
    return merge_pass_metrics(
        batches.selectExpr("*", "batch_size AS n_rows", "1 AS n_batches"), by
    )


def evaluate_passes(outputs: DataFrame, by: Sequence[str] = PASS_KEYS) -> DataFrame:
    """Compute loss and batch-averaged penalized AUC per pass. Rows must already have `batch_no` and `slot_no`."""
    return epoch_metrics(batch_metrics(outputs, by), by)


def cell_weighted_mean(metric: str) -> Column:
    """Average an `evaluate_batches` metric, weighted by cell count. Decimal sums make it order-independent."""
    sum_expr = f"double(sum(try_cast({metric} * n_cells AS decimal(38, 18))))"
    mean_expr = f"try_divide({sum_expr}, sum(n_cells * int({metric} IS NOT NULL)))"
    return expr(f"IF(isnan(max({metric})), double('NaN'), {mean_expr})")


def evaluate(
    scored_df: DataFrame,
    by: Sequence[str],
    batch_size: int = BATCH_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Randomly batch the rows with well-formed `scores` in each group and evaluate the group as a pass.

    Penalized AUC depends on batch size, so only metrics computed this way are comparable with validation passes.
    Batch assignment is independent of the scores: groups with the same examples get the same batches.
    """
    batched_df = assign_batches(
        scored_df.filter(is_probability_vector("scores")), batch_size, seed=seed, by=by
    )
    grouped_batches = evaluate_batches(batched_df, by).groupBy(*by)
    metrics = (cell_weighted_mean(name).alias(name) for name in ("loss", "auc"))
    return grouped_batches.agg(
        F.sum("batch_size").alias("n_rows"), count("*").alias("n_batches"), *metrics
    )


def loss_by_finding(outputs: DataFrame) -> DataFrame:
    """Compute cross-entropy per pass and finding, both overall and separately for hard and soft targets."""
    target = col("target")
    return (
        explode_to_cells(get_valid_outputs(outputs), PASS_KEYS)
        .withColumns(
            {"cost": bce_loss(target, col("score")), "soft": is_soft_label(target)}
        )
        .groupBy(*PASS_KEYS, "finding_no")
        .agg(
            expr("count(*) AS n"),
            expr("count_if(soft) AS n_soft"),
            expr("avg(cost) AS loss"),
            expr("avg(IF(soft, NULL, cost)) AS hard_loss"),
            expr("avg(IF(soft, cost, NULL)) AS soft_loss"),
        )
        .select(
            *PASS_KEYS, finding_name(), "n", "n_soft", "loss", "hard_loss", "soft_loss"
        )
    )


def roc_auc(outputs: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC per finding over each full pass, excluding soft targets."""
    return _compute_pass_stats(outputs).select(
        *PASS_KEYS,
        finding_name(),
        "n_positive",
        "n_negative",
        hard_label_auc().alias("auc"),
    )


def masking_penalty(outputs: DataFrame) -> DataFrame:
    """Compute the AUC lost per pass and finding by counting soft targets as errors instead of excluding them."""
    return _compute_pass_stats(outputs).select(
        *PASS_KEYS,
        finding_name(),
        "n",
        col("n_soft").alias("n_masked"),
        hard_label_auc().alias("auc_dropped"),
        masked_auc().alias("auc_masked"),
        (hard_label_auc() - masked_auc()).alias("penalty"),
    )


def batch_auc_gap(outputs: DataFrame) -> DataFrame:
    """Compare batch-averaged and full-pass penalized AUC for each pass and finding."""
    group_keys = [*PASS_KEYS, "finding_no"]
    batch_avg_df = (
        _compute_batch_stats(outputs)
        .withColumn("auc", penalized_auc())
        .groupBy(*group_keys)
        .agg(
            expr("count(*) AS n_batches"),
            expr("count_if(n_positive = 0) AS n_without_positive"),
            weighted_mean("auc", "n").alias("weighted_auc"),
            expr("avg(auc) AS unweighted_auc"),
        )
    )
    full_pass_df = _compute_pass_stats(outputs).select(
        *group_keys, penalized_auc().alias("whole_auc")
    )
    return batch_avg_df.join(full_pass_df, group_keys).select(
        *PASS_KEYS,
        finding_name(),
        "n_batches",
        "n_without_positive",
        "weighted_auc",
        "unweighted_auc",
        "whole_auc",
    )


def histogram_auc(
    df: DataFrame, keys: Sequence[str], n_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Estimate the number of concordant pairs (`wins`) per group and `finding_no` from a score histogram.

    Pairs in different bins are ranked exactly; pairs in the same bin (`unsure`) count as half. Partial
    aggregation builds the histograms before the shuffle, so the window processes only one row per bin.
    """
    group_keys = [*keys, "finding_no"]
    return (
        explode_to_cells(df, keys)
        .groupBy(*group_keys, expr(f"int(double(score) * {n_bins}) AS bin"))
        .agg(
            expr("count_if(target = 1) AS positives"),
            expr("count_if(target = 0) AS negatives"),
        )
        .selectExpr(
            "*",
            f"sum(negatives) OVER (PARTITION BY {', '.join(group_keys)} ORDER BY bin) AS negatives_so_far",
        )
        .groupBy(*group_keys)
        .agg(
            expr("sum(positives) AS n_positive"),
            expr("sum(negatives) AS n_negative"),
            expr("sum(positives * (negatives_so_far - negatives / 2)) AS wins"),
            expr("sum(double(positives) * negatives) AS unsure"),
        )
    )


def approx_roc_auc(outputs: DataFrame, n_bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Approximate the ROC AUC per pass and finding from score histograms, with a guaranteed `error_bound`.

    Passes are partitioned into large contiguous blocks, because a task with a few rows from every pass would have
    as many bins as cells. Duplicate rows fall in the same block, so the same shuffle also deduplicates them.
    """
    valid_df = outputs.filter(is_well_formed()).selectExpr(
        *SLOT_KEYS, "targets", "scores", f"{_ROW_BLOCK_HASH} AS stretch"
    )
    partitioned_df = valid_df.repartition(
        default_partition_count(valid_df.sparkSession), *PASS_KEYS, "stretch"
    )
    return histogram_auc(partitioned_df.distinct(), PASS_KEYS, n_bins).select(
        *PASS_KEYS,
        finding_name(),
        "n_positive",
        "n_negative",
        hard_label_auc().alias("auc"),
        (
            expr("try_divide(unsure / 2, double(n_positive) * n_negative)")
            + _FLOAT_TOLERANCE
        ).alias("error_bound"),
    )
