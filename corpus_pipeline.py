"""Build training sequences from raw documents: filter by language, deduplicate, mix sources, and pack.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the
last return rows of `docs` unchanged, with every input column. Empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from rayfold.llm import exact_dedup, language, mixing, near_dedup, queries
from rayfold.llm.frames import materialize
from rayfold.llm.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or do not confidently match a language declared in `docs`."""
    docs = queries.prepare_for_text_processing(docs)
    return language.drop_unidentified(docs, queries.fit_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id."""
    return exact_dedup.drop_exact_duplicates(queries.prepare_for_text_processing(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (SimHash of three-word shingles, Hamming distance <= 2)."""
    return near_dedup.drop_near_duplicates(
        queries.prepare_for_text_processing(docs), shingle_words=3, max_distance=2
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens with temperature-scaled source, language and topic shares; null is its own category."""
    return mixing.mix_documents(queries.prepare_for_text_processing(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into padding-free sequences of 1 to 1,024 tokens, treating null text as empty."""
    return queries.build_sequence_layout(queries.prepare_for_text_processing(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus-pipeline").getOrCreate(), args.data_dir
    ).write.parquet(args.output)
