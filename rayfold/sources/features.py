"""Read feature tables from plain Parquet or from the committed parts of a feature extraction."""

from pyspark.sql import DataFrame, SparkSession

from rayfold.runtime import create_local_df
from rayfold.sources.versions import Versions


def read_extracted(spark: SparkSession, store: Versions) -> DataFrame:
    """Read the extraction results for all processed files. Files that are not `readable` have no `features`."""
    schema = "image_path string, features array<float>, readable boolean"
    if not store.folders:
        return create_local_df(spark, [], schema)
    return spark.read.schema(schema).parquet(
        *(f"{folder}/features" for folder in store.folders.values())
    )


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read plain Parquet or committed extraction output as an `image_features` table."""
    store = Versions(spark, path)
    if not store.folders:
        return spark.read.parquet(path)
    return read_extracted(spark, store).filter("readable").drop("readable")
