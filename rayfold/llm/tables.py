"""Schemas and reader for the Parquet tables of a corpus."""

from pyspark.sql import DataFrame, SparkSession

from rayfold.sources.tables import get_table_path

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table by name. The schema is inferred from its files and may extend the one in `TABLE_SCHEMAS`."""
    return spark.read.parquet(get_table_path(data_dir, name))
