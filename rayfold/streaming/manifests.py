"""Streaming validation, relabelling and split assignment for incoming manifest lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from rayfold.operators.labels import per_label_policy
from rayfold.operators.manifests import parse_lines, rejection_reason
from rayfold.operators.splits import DEFAULT_PREPARATION, Preparation
from rayfold.schema import MANIFEST, TABLES
from rayfold.streaming.sinks import start

QUARANTINE_SPLIT = "quarantine"


def prepare_splits(
    lines: DataFrame,
    output: str,
    preparation: Preparation = DEFAULT_PREPARATION,
    every: str | None = None,
) -> StreamingQuery:
    """Apply the label policy and append each valid line to `rows/split=<patient's split>`.

    Invalid lines go to `rows/split=quarantine` with their raw text and a `reason`. A single file sink
    commits each micro-batch's valid and rejected rows atomically. The query is stateless.
    """
    if QUARANTINE_SPLIT in preparation.weights:
        raise ValueError(f"{QUARANTINE_SPLIT!r} cannot be the name of a split")
    is_valid = col("reason").isNull()
    routed_df = (
        per_label_policy(parse_lines(lines), preparation.policy)
        .withColumn("reason", rejection_reason())
        .withColumns(
            {
                "line_text": when(~is_valid, col("line_text")),
                "split": when(is_valid, preparation.split()).otherwise(
                    QUARANTINE_SPLIT
                ),
            }
        )
        .drop("status")
    )
    writer = (
        routed_df.writeStream.format("parquet")
        .partitionBy("split")
        .option("path", f"{output}/rows")
    )
    return start(writer, output, every)


def read_prepared(spark: SparkSession, output: str) -> DataFrame:
    """Read the valid rows of all splits, with their source delivery ID and line number."""
    valid_df = _read_output_rows(spark, output).filter(col("split") != QUARANTINE_SPLIT)
    return valid_df.select("delivery_id", "line_no", *MANIFEST.names, "split")


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Read the quarantined lines and their rejection reasons."""
    rejected_df = _read_output_rows(spark, output).filter(
        col("split") == QUARANTINE_SPLIT
    )
    return rejected_df.select(
        "delivery_id", "line_no", "received_at", "line_text", "reason"
    )


def _read_output_rows(spark: SparkSession, output: str) -> DataFrame:
    schema = (
        f"{TABLES['manifest_lines']}, {MANIFEST.toDDL()}, reason string, split string"
    )
    return spark.read.schema(schema).parquet(f"{output}/rows")
