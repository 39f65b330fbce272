"""DeLong test for comparing two runs' AUCs on the same test images (DeLong, DeLong and Clarke-Pearson, 1988)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log2,
)

from rayfold.functions.labels import finding_name
from rayfold.functions.vectors import is_probability_vector
from rayfold.operators.joins import fits_broadcast
from rayfold.operators.ordered import running_sums
from rayfold.operators.predictions import latest_scores, join_ground_truth
from rayfold.operators.tallies import explode_to_cells
from rayfold.runtime import default_partition_count
from rayfold.schema import N_FINDINGS

BASELINE_POLICY = "izeros_u066"

# Runs are compared only if these settings match.
MATCHED_SETTINGS = ("architecture", "pretrained", "learning_rate")

# Critical z-value for a two-sided 95% confidence interval.
Z_95 = 1.96

# With this many blocks per power of two, each block spans fewer than 750,000 distinct float32 scores.
_BLOCKS_PER_DOUBLING = 16
_ZERO_SCORE_BLOCK = -(1 << 31)

# Blocks with more cells than this are treated as skewed and split before ranking.
MAX_BLOCK_CELLS = 1 << 18

# Each row explodes into one cell per finding and comparison, so sort tasks are sized by cell count.
CELLS_PER_TASK = 1 << 19

_CLASS_WEIGHTS = {"positives": "n * target", "negatives": "n * (1 - target)"}


def policy_significance(
    scores: DataFrame,
    manifest: DataFrame,
    runs: DataFrame,
    baseline_policy: str = BASELINE_POLICY,
) -> DataFrame:
    """Compute `paired_auc_difference` between each scored baseline run and each matching run of another policy.

    Each comparison uses the manifest rows for which both runs' latest scores are well-formed.
    """
    comparison_keys = ["baseline_run_id", "run_id", "policy_name"]
    scored_runs = runs.join(scores.select("run_id").distinct(), "run_id")
    is_baseline = col("policy_name") == baseline_policy
    baseline_runs = scored_runs.filter(is_baseline).select(
        col("run_id").alias("baseline_run_id"), *MATCHED_SETTINGS
    )
    comparisons = baseline_runs.join(
        scored_runs.filter(~is_baseline), list(MATCHED_SETTINGS)
    ).select(*comparison_keys)

    valid_scores = (
        latest_scores(scores)
        .filter(is_probability_vector("scores"))
        .select("run_id", "image_path", "scores")
    )
    baseline_scores = valid_scores.toDF(
        "baseline_run_id", "image_path", "baseline_scores"
    )
    matched_df = baseline_scores.join(
        broadcast(comparisons) if fits_broadcast(comparisons) else comparisons,
        comparison_keys[0],
    )
    pairs = join_ground_truth(
        matched_df.join(valid_scores, ["run_id", "image_path"]), manifest
    )
    return paired_auc_difference(pairs, comparisons, manifest.count())


def paired_auc_difference(
    pairs: DataFrame, groups: DataFrame, max_group_size: int | None = None
) -> DataFrame:
    """Compare the AUCs of `baseline_scores` and `scores` on the same `targets`, per group and finding.

    A row's placement value is the fraction of its opposite-class pairs that are ranked correctly. `std_error` is
    derived from the within-class variance of the difference between each row's two placement values. It and the
    confidence interval of the AUC difference (`ci_low`, `ci_high`) are null unless each class has at least two rows.

    Pass `max_group_size`, an upper bound on the rows per group, to avoid counting them.
    """
    if max_group_size is None:
        max_group_size = (
            pairs.groupBy(*groups.columns).count().agg(F.max("count")).first()[0] or 0
        )
    n_tasks = max(
        default_partition_count(pairs.sparkSession),
        groups.count() * max_group_size * N_FINDINGS // CELLS_PER_TASK,
    )
    group_keys = [*groups.columns, "finding_no"]
    placeholder_df = groups.withColumn(
        "finding_no", explode(lit(list(range(N_FINDINGS))))
    )
    ranked_df = _rank_paired_scores(
        pairs, groups.columns, n_tasks, may_crowd=max_group_size > MAX_BLOCK_CELLS
    )
    cells = ranked_df.unionByName(placeholder_df, allowMissingColumns=True)

    def class_sum_sql(target: int, expr: str) -> str:
        return f"sum(IF(target = {target}, n * {expr}, 0))"

    def scaled_variance_sql(target: int) -> str:
        n, sum_diff, sum_sq_diff = (
            class_sum_sql(target, f"pow(outranked - baseline_outranked, {power})")
            for power in range(3)
        )
        return f"IF({n} > 1, greatest({n} * {sum_sq_diff} - pow({sum_diff}, 2), 0) / ({n} - 1), NULL)"

    n_pairs = f"double({class_sum_sql(1, '1')}) * {class_sum_sql(0, '1')}"
    metrics = cells.groupBy(*group_keys).agg(
        F.expr(f"{class_sum_sql(1, '1')} AS n_positive"),
        F.expr(f"{class_sum_sql(0, '1')} AS n_negative"),
        F.expr(
            f"try_divide({class_sum_sql(1, 'baseline_outranked')}, {n_pairs}) AS baseline_auc"
        ),
        F.expr(f"try_divide({class_sum_sql(1, 'outranked')}, {n_pairs}) AS auc"),
        F.expr(
            f"try_divide(sqrt({scaled_variance_sql(1)} + {scaled_variance_sql(0)}), {n_pairs}) AS std_error"
        ),
    )
    auc_diff = col("auc") - col("baseline_auc")
    margin = Z_95 * col("std_error")
    ci_bounds = (auc_diff - margin).alias("ci_low"), (auc_diff + margin).alias(
        "ci_high"
    )
    return metrics.select(
        *groups.columns, finding_name(), *metrics.columns[len(group_keys) :], *ci_bounds
    )


def _rank_paired_scores(
    pairs: DataFrame, by: Sequence[str], n_tasks: int, may_crowd: bool
) -> DataFrame:
    """Return cells with weight `n` and the number of opposite-class cells they outrank per run. Ties count as half.

    If blocks may be skewed (`may_crowd`), duplicate rows are aggregated first so that salting by row hash can split
    any tied cells.
    """
    group_keys = ["finding_no", *by]
    vector_cols = ["targets", "baseline_scores", "scores"]
    weighted_df = (
        pairs.groupBy(*by, *vector_cols).agg(count("*").alias("n"))
        if may_crowd
        else pairs.withColumn("n", lit(1))
    )
    cells = (
        explode_to_cells(
            weighted_df.withColumn("row_hash", F.hash(*vector_cols)),
            [*by, "n", "row_hash", "baseline_scores"],
        )
        .filter("target IS NOT NULL")
        .withColumns(
            {
                "baseline_score": F.expr("baseline_scores[finding_no]"),
                "run_score": col("score"),
            }
        )
        .drop("baseline_scores", "score")
    )
    unpivoted_df = cells.selectExpr(
        "*", "stack(2, true, baseline_score, false, run_score) AS (is_baseline, score)"
    )
    baseline_ranked_df = _rank_cells(
        cells.withColumnRenamed("baseline_score", "score"),
        unpivoted_df.filter("is_baseline"),
        group_keys,
        n_tasks,
        may_crowd,
    ).withColumnsRenamed({"outranked": "baseline_outranked", "run_score": "score"})
    return _rank_cells(
        baseline_ranked_df,
        unpivoted_df.filter("NOT is_baseline"),
        group_keys,
        n_tasks,
        may_crowd,
    )


def _rank_cells(
    cells: DataFrame,
    source_cells: DataFrame,
    group_keys: Sequence[str],
    n_tasks: int,
    may_crowd: bool,
) -> DataFrame:
    """Replace each cell's `score` with `outranked`, the number of opposite-class cells it outranks in its group.

    Cells are ranked within a window partition, then offset by the totals of the group's other partitions. The totals
    come from `source_cells`, which holds the same cells but is cheaper to compute. Each partition is a score block.
    Skewed blocks are split further by exact score and salt, so even a dominant score does not become a hot key.
    """
    block = coalesce(
        floor(log2("score") * _BLOCKS_PER_DOUBLING), lit(_ZERO_SCORE_BLOCK)
    )
    cells, source_cells = (
        df.withColumn("block", block) for df in (cells, source_cells)
    )
    range_keys = partition_keys = ["block", *group_keys]
    if may_crowd:
        n_salts = ceil(count("*") / MAX_BLOCK_CELLS).alias("n_salts")
        skewed_blocks = broadcast(
            source_cells.groupBy(*range_keys).agg(n_salts).filter("n_salts > 1")
        )
        salting_cols = {
            "tie": F.expr("nvl2(n_salts, score, 0)"),
            "salt": F.expr("nvl(pmod(row_hash, n_salts), 0)"),
        }
        cells, source_cells = (
            df.join(skewed_blocks, range_keys, "left").withColumns(salting_cols)
            for df in (cells, source_cells)
        )
        range_keys, partition_keys = [*range_keys, "tie"], [*range_keys, "tie", "salt"]

    def local_rank_sql(class_name: str) -> str:
        sum_prefix = f"sum({_CLASS_WEIGHTS[class_name]}) OVER (PARTITION BY {', '.join(partition_keys)} ORDER BY score RANGE"
        return f"{sum_prefix} UNBOUNDED PRECEDING) - {sum_prefix} CURRENT ROW) / 2"

    return (
        cells.repartition(n_tasks, *partition_keys)
        .withColumn(
            "outranked",
            F.expr(
                f"IF(target = 1, {local_rank_sql('negatives')}, {local_rank_sql('positives')})"
            ),
        )
        .join(
            _compute_rank_offsets(
                source_cells, group_keys, range_keys, partition_keys
            ).hint("merge"),
            partition_keys,
        )
        .withColumn(
            "outranked", F.expr("outranked + IF(target = 1, negatives, positives)")
        )
        .drop("score", "block", "n_salts", "tie", "salt", *_CLASS_WEIGHTS)
    )


def _compute_rank_offsets(
    cells: DataFrame,
    group_keys: Sequence[str],
    range_keys: Sequence[str],
    partition_keys: Sequence[str],
) -> DataFrame:
    """For each window partition, count the `positives` and `negatives` its cells outrank in other partitions.

    Cells in a lower score range (`range_keys`) count in full. Partitions in the same range are tied and count as half.
    """
    totals = cells.groupBy(*partition_keys).agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in _CLASS_WEIGHTS.items())
    )
    sum_exprs = {f"{name}_so_far": name for name in _CLASS_WEIGHTS}
    order_by = [name for name in partition_keys if name not in group_keys]
    tie_window = f"OVER (PARTITION BY {', '.join(range_keys)})"
    return running_sums(
        totals, group_keys, col("block"), order_by, sum_exprs
    ).selectExpr(
        *partition_keys,
        *(
            f"(min({cumsum_col} - {name}) {tie_window} + max({cumsum_col}) {tie_window} - {name}) / 2 AS {name}"
            for cumsum_col, name in sum_exprs.items()
        ),
    )
