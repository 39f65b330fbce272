"""Read and write a study's Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from rayfold.schema import TABLES


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in `data_dir`, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(TABLES[name]).parquet(get_table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the order requested."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_trigger: int | None = 1000
) -> DataFrame:
    """Read a table as a file stream, processing at most `files_per_trigger` files per micro-batch."""
    reader = spark.readStream.schema(TABLES[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # The file stream source rejects single-file paths, so use a glob that matches either a file or a directory.
    return reader.parquet(get_table_path(data_dir, f"{{{name}}}"))


def materialize_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new Parquet table and read it back so that downstream steps do not recompute it."""
    df.write.partitionBy(*partition_by).parquet(path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return materialized_df.select(*df.columns) if partition_by else materialized_df
