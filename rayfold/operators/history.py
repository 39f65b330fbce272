"""Progress reports, learning curves and model selection from the per-batch log of training runs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    expr,
    greatest,
    isnan,
    lit,
    posexplode,
    shiftright,
    when,
)

from rayfold.defaults import REPORT_INTERVAL
from rayfold.functions.labels import finding_name
from rayfold.functions.scores import round_for_ranking, weighted_mean
from rayfold.functions.vectors import has_nan, is_finite, is_finite_vector
from rayfold.operators.ordered import latest_per_key, running_sums
from rayfold.schema import BATCH_KEYS, EPOCH_KEYS, FINDINGS, N_FINDINGS, PASS_KEYS

# Each pass is split into blocks of 2**BLOCK_BITS batch numbers so that long passes are distributed across tasks.
BLOCK_BITS = 12
BLOCK_KEYS = (*PASS_KEYS, "block_no")


class DivergenceError(RuntimeError):
    """Raised when a training run has a NaN loss, target or score."""


def _get_latest_log_entries(log_df: DataFrame, *cols: str) -> DataFrame:
    return latest_per_key(
        log_df.select(*BATCH_KEYS, "logged_at", *cols), BATCH_KEYS, "logged_at"
    ).drop("logged_at")


def _is_valid_batch() -> Column:
    return expr("(batch_size > 0) IS TRUE") & is_finite("loss") & is_finite("auc")


def block_no() -> Column:
    """Return the index of the block that contains a batch within its pass."""
    return shiftright("batch_no", BLOCK_BITS)


def get_valid_batches(log_df: DataFrame) -> DataFrame:
    """Return the latest entry per batch if its size and metrics are valid, with no fallback to earlier entries."""
    return _get_latest_log_entries(log_df, "batch_size", "loss", "auc").filter(
        _is_valid_batch()
    )


def _with_running_means(log_df: DataFrame) -> DataFrame:
    sum_exprs = {
        "n_seen": "bigint(batch_size)",
        "loss_sum": "loss * batch_size",
        "auc_sum": "auc * batch_size",
    }
    return running_sums(
        get_valid_batches(log_df), PASS_KEYS, block_no(), ["batch_no"], sum_exprs
    ).selectExpr(
        "*", "loss_sum / n_seen AS running_loss", "auc_sum / n_seen AS running_auc"
    )


def running_weighted_mean(log_df: DataFrame) -> DataFrame:
    """Return each batch's loss and AUC with their running means within the pass, weighted by batch size."""
    return _with_running_means(log_df).select(
        *BATCH_KEYS, "loss", "auc", "n_seen", "running_loss", "running_auc"
    )


def progress_report(log_df: DataFrame, interval: int = REPORT_INTERVAL) -> DataFrame:
    """Report current and running metrics every `interval` batches; running metrics include the batches in between."""
    return (
        _with_running_means(log_df)
        .filter(col("batch_no") % interval == 0)
        .selectExpr(
            *BATCH_KEYS,
            "group_size AS n_batches",
            "loss",
            "auc",
            "running_loss",
            "running_auc",
        )
    )


def running_label_auc(log_df: DataFrame, phase: str = "valid") -> DataFrame:
    """Return each finding's batch AUC with its running mean within the pass, not weighted by batch size.

    The window is computed over whole vectors before they are exploded into one row per finding.
    """
    batches_df = _get_latest_log_entries(
        log_df.filter(col("phase") == phase), "finding_aucs"
    ).filter(is_finite_vector("finding_aucs", N_FINDINGS))
    sum_exprs = {
        "n_seen": "1L",
        **{name: f"finding_aucs[{index}]" for index, name in enumerate(FINDINGS)},
    }
    keys = (*EPOCH_KEYS, "batch_no")
    return (
        running_sums(batches_df, EPOCH_KEYS, block_no(), ["batch_no"], sum_exprs)
        .select(*keys, "n_seen", "finding_aucs", array(*FINDINGS).alias("sums"))
        .select("*", posexplode("finding_aucs").alias("finding_no", "batch_auc"))
        .select(
            *keys,
            finding_name(),
            "batch_auc",
            expr("sums[finding_no] / n_seen AS running_auc"),
        )
    )


def _learning_curve_aggregates() -> list[Column]:
    """Build the weighted loss and AUC aggregates for each phase, ignoring batches with a null size."""
    weights = {
        phase: f"IF(phase = '{phase}', batch_size, NULL)"
        for phase in ("train", "valid")
    }
    return [
        weighted_mean(metric, weight).alias(f"{phase}_{metric}")
        for metric in ("loss", "auc")
        for phase, weight in weights.items()
    ]


def learning_curves(log_df: DataFrame) -> DataFrame:
    """Return training and validation metrics per epoch, weighted by batch size and null for a missing phase."""
    return (
        get_valid_batches(log_df)
        .groupBy(*EPOCH_KEYS)
        .agg(*_learning_curve_aggregates())
    )


def _deduplicate_log(log_df: DataFrame) -> DataFrame:
    """Keep the latest entry per batch, adding `block_no` and `had_nan` (whether any entry had a NaN loss)."""
    batches_df = log_df.groupBy(*BATCH_KEYS).agg(
        *(
            expr(f"max_by({name}, logged_at) AS {name}")
            for name in ("batch_size", "loss", "auc")
        ),
        expr("bool_or(isnan(loss)) AS had_nan"),
    )
    return batches_df.withColumn("block_no", block_no())


def aggregate_block_metrics(log_df: DataFrame) -> DataFrame:
    """Aggregate valid batches into one row per block; `had_nan` flags a NaN loss in any of the block's entries."""
    return (
        _deduplicate_log(log_df)
        .withColumn("weight", when(_is_valid_batch(), col("batch_size")))
        .groupBy(*BLOCK_KEYS)
        .agg(
            F.sum("weight").alias("batch_size"),
            weighted_mean("loss", "weight").alias("loss"),
            weighted_mean("auc", "weight").alias("auc"),
            bool_or("had_nan").alias("had_nan"),
        )
    )


def build_monitored_curves(blocks_df: DataFrame) -> DataFrame:
    """Roll up `aggregate_block_metrics` output for every logged epoch; `diverged` flags a NaN training loss."""
    return blocks_df.groupBy(*EPOCH_KEYS).agg(
        *_learning_curve_aggregates(),
        expr("bool_or(had_nan AND phase = 'train') AS diverged"),
    )


def mark_saved_epochs(curves_df: DataFrame) -> DataFrame:
    """Add `is_saved` where validation AUC exceeds 0 and all earlier epochs, and `is_best` for a run's last save."""
    run_window = Window.partitionBy("run_id")
    auc = round_for_ranking("valid_auc")
    previous_best = F.max(auc).over(
        run_window.orderBy("epoch_no").rowsBetween(Window.unboundedPreceding, -1)
    )
    last_saved_epoch = F.max(when(col("is_saved"), col("epoch_no"))).over(run_window)
    return curves_df.withColumn(
        "is_saved", (auc > greatest(previous_best, lit(0.0))).eqNullSafe(True)
    ).withColumn("is_best", last_saved_epoch.eqNullSafe(col("epoch_no")))


def best_epoch(log_df: DataFrame) -> DataFrame:
    """Return each run's best epoch by validation AUC (earliest on ties) and its number of saved checkpoints."""
    return (
        mark_saved_epochs(learning_curves(log_df.filter("phase = 'valid'")))
        .selectExpr("*", "count_if(is_saved) OVER (PARTITION BY run_id) AS n_saves")
        .filter("is_best")
        .select(*EPOCH_KEYS, "valid_auc", "valid_loss", "n_saves")
    )


def check_divergence(
    runs_df: DataFrame, log_df: DataFrame, outputs_df: DataFrame, fail: bool = False
) -> DataFrame:
    """Report each run's total and diverged training batch counts, and its first diverged batch.

    A batch has diverged if it has a NaN loss, target or score. If `fail` is set, raise `DivergenceError` for the
    first diverged run.
    """
    batch_keys = (*EPOCH_KEYS, "batch_no")
    log_flags_df = log_df.filter("phase = 'train'").select(
        *batch_keys, isnan("loss").alias("is_nan")
    )
    output_flags_df = outputs_df.filter("phase = 'train'").select(
        *batch_keys, (has_nan("scores") | has_nan("targets")).alias("is_nan")
    )
    run_stats_df = (
        log_flags_df.unionByName(output_flags_df)
        .groupBy(*batch_keys)
        .agg(expr("bool_or(is_nan) AS is_nan"))
        .groupBy("run_id")
        .agg(
            expr("count(*) AS n_batches"),
            expr("count_if(is_nan) AS n_diverged"),
            expr("min(IF(is_nan, struct(epoch_no, batch_no), NULL)) AS earliest"),
        )
    )
    report_df = runs_df.join(run_stats_df, "run_id", "left").selectExpr(
        "run_id",
        "coalesce(n_batches, 0) AS n_batches",
        "coalesce(n_diverged, 0) AS n_diverged",
        "earliest IS NOT NULL AS diverged",
        "earliest.epoch_no AS first_epoch",
        "earliest.batch_no AS first_batch",
    )
    if fail and (run := report_df.filter("diverged").orderBy("run_id").first()):
        raise DivergenceError(
            f"run {run.run_id} diverged in epoch {run.first_epoch}, batch {run.first_batch}"
        )
    return report_df
