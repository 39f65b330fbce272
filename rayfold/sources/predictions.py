"""Read and write predicted probabilities as two-column CSV files partitioned by run and finding."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode
from pyspark.sql.types import StructType

from rayfold.functions.labels import finding_name
from rayfold.sources.csv import read_csv, write_csv

DEFAULT_HEADER = ("SUBJECT_ID", "PROBABILITY")


def write_predictions(
    df: DataFrame, path: str, n_partitions: int, header: Sequence[str] = DEFAULT_HEADER
) -> None:
    """Explode `scores` and write them to `run_id=<run>/finding=<finding>`, using `header` as the column names.

    Range partitioning by run and image path limits the files per task and spreads large runs across tasks.
    """
    id_col, probability_col = header
    partitioned_df = df.repartitionByRange(n_partitions, "run_id", "image_path")
    exploded_df = partitioned_df.select(
        "*", posexplode("scores").alias("finding_no", "score")
    )
    output_df = exploded_df.select(
        col("image_path").alias(id_col),
        col("score").alias(probability_col),
        "run_id",
        finding_name(),
    )
    write_csv(output_df, path, "run_id", "finding")


def read_predictions(
    spark: SparkSession, path: str, header: Sequence[str] = DEFAULT_HEADER
) -> DataFrame:
    """Read the output of `write_predictions` as `run_id`, `finding`, `subject_id` and `probability`."""
    id_col, probability_col = header
    schema = StructType().add(id_col, "string").add(probability_col, "float")
    df = read_csv(spark, path, schema.add("run_id", "long").add("finding", "string"))
    return df.toDF("subject_id", "probability", "run_id", "finding").select(
        "run_id", "finding", "subject_id", "probability"
    )
