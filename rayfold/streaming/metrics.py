"""Streaming metrics for running jobs. Each micro-batch recomputes only the affected keys, using the batch operators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by
from pyspark.sql.streaming import StreamingQuery

from rayfold.functions.labels import pack_hard_labels
from rayfold.functions.vectors import is_probability_vector
from rayfold.operators import history, passes, predictions
from rayfold.operators.joins import semi_join
from rayfold.schema import BATCH_KEYS, EPOCH_KEYS, PASS_KEYS
from rayfold.streaming.sinks import SummaryTable, foreach_updated_keys, start


def track_passes(
    outputs: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each pass's loss and penalized AUC in `history`, handling late and duplicate rows.

    Only batches with new rows are re-ranked: their previous contribution to the pass is retracted and
    the updated one is added. The other batches in the pass are not read.
    """
    table = _history_table(outputs.sparkSession, output)

    def process_batch(df: DataFrame, batch_id: int) -> None:
        metrics_df = passes.evaluate_passes(
            _build_signed_changelog(df), [*PASS_KEYS, "sign"]
        )
        changes_df = metrics_df.withColumns(
            {name: col(name) * col("sign") for name in ("n_rows", "n_batches")}
        )
        existing_df = table.read().join(
            df.select(*PASS_KEYS).distinct(), list(PASS_KEYS), "left_semi"
        )
        table.upsert(
            passes.merge_pass_metrics(changes_df.drop("sign").unionByName(existing_df)),
            batch_id,
        )

    valid_df = outputs.filter(passes.is_well_formed()).drop("logged_at")
    return start(
        foreach_updated_keys(valid_df, BATCH_KEYS, process_batch), output, every
    )


def read_pass_metrics(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest metrics for each pass."""
    return _history_table(spark, output).read()


def track_curves(
    log: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain learning curves in `curves`, flagging epochs that logged a NaN training loss.

    Each batch uses its most recently logged entry, regardless of arrival order. Subtracting a very large loss
    from a sum loses precision, so blocks of batches with new entries are re-aggregated instead, and the
    affected epochs are recomputed from the stored block sums.
    """
    blocks_table = _blocks_table(log.sparkSession, output)
    curves_table = _curves_table(log.sparkSession, output)

    def process_batch(df: DataFrame, batch_id: int) -> None:
        blocks_table.upsert(history.aggregate_block_metrics(df), batch_id)
        epoch_blocks_df = blocks_table.read().join(
            df.select(*EPOCH_KEYS).distinct(), list(EPOCH_KEYS), "left_semi"
        )
        curves_table.upsert(history.build_monitored_curves(epoch_blocks_df), batch_id)

    entries_df = log.drop("finding_aucs").withColumn("block_no", history.block_no())
    return start(
        foreach_updated_keys(entries_df, history.BLOCK_KEYS, process_batch),
        output,
        every,
    )


def read_curves(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest learning curves, with `is_best` marking each run's best epoch so far."""
    return history.mark_saved_epochs(_curves_table(spark, output).read()).drop(
        "is_saved"
    )


def track_confusion(
    scores: DataFrame, manifest: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each run's confusion counts and F1 in `confusion`.

    For each image in a micro-batch, the counts from its previous scores are retracted and those from its latest
    scores are added. Superseded scores therefore have no effect, and other images are not recounted. The
    manifest is scanned once per micro-batch, and only rows for the affected images are aggregated and shuffled.
    """
    table = _confusion_table(scores.sparkSession, output)
    labels_df = manifest.select("image_path", pack_hard_labels().alias("targets"))

    def process_batch(df: DataFrame, batch_id: int) -> None:
        by_image = _build_signed_changelog(df).groupBy(*predictions.SCORE_KEYS, "sign")
        latest_df = by_image.agg(max_by("scores", "scored_at").alias("scores")).filter(
            is_probability_vector("scores")
        )
        targets_df = (
            semi_join(labels_df, df.select("image_path").distinct())
            .groupBy(*labels_df.columns)
            .count()
        )
        pairs = predictions.pad_missing_groups(
            targets_df.join(latest_df, "image_path"), df.select("run_id").distinct()
        )
        counts_df = (
            predictions.confusion_counts(
                pairs, ["run_id"], weight=col("sign") * col("count")
            )
            .unionByName(table.read().drop("f1"))
            .groupBy("run_id", "finding")
            .agg(*(F.sum(name).alias(name) for name in predictions.CONFUSION_COUNTS))
        )
        table.upsert(predictions.f1_per_label(counts_df), batch_id)

    return start(
        foreach_updated_keys(scores, predictions.SCORE_KEYS, process_batch),
        output,
        every,
    )


def read_confusion(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest confusion counts and F1 for each run and finding."""
    return _confusion_table(spark, output).read()


def _build_signed_changelog(df: DataFrame) -> DataFrame:
    """Emit every row with `sign` 1, plus a retraction with `sign` -1 for each row from an earlier micro-batch."""
    return df.selectExpr(
        "* EXCEPT (is_new)", "explode(IF(is_new, array(1), array(1, -1))) AS sign"
    )


def _history_table(spark: SparkSession, output: str) -> SummaryTable:
    schema = "run_id bigint, epoch_no int, phase string, n_rows bigint, n_batches bigint, loss double, auc double"
    return SummaryTable(spark, f"{output}/history", schema, PASS_KEYS)


def _blocks_table(spark: SparkSession, output: str) -> SummaryTable:
    keys_ddl = "run_id bigint, epoch_no int, phase string, block_no bigint"
    metrics_ddl = "batch_size bigint, loss double, auc double, had_nan boolean"
    return SummaryTable(
        spark, f"{output}/blocks", f"{keys_ddl}, {metrics_ddl}", history.BLOCK_KEYS
    )


def _curves_table(spark: SparkSession, output: str) -> SummaryTable:
    metrics_ddl = "train_loss double, valid_loss double, train_auc double, valid_auc double, diverged boolean"
    return SummaryTable(
        spark,
        f"{output}/curves",
        f"run_id bigint, epoch_no int, {metrics_ddl}",
        EPOCH_KEYS,
    )


def _confusion_table(spark: SparkSession, output: str) -> SummaryTable:
    schema = "run_id bigint, finding string, tn bigint, fp bigint, fn bigint, tp bigint, f1 double"
    return SummaryTable(spark, f"{output}/confusion", schema, ["run_id", "finding"])
