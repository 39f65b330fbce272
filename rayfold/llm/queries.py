"""Corpus operators with their default settings, each exposed as a function of `(spark, data_dir)`."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, format_string, lower

from rayfold.llm import (
    exact_dedup,
    language,
    mixing,
    near_dedup,
    neighbours,
    packing,
    quality,
    toxicity,
    urls,
    warc,
)
from rayfold.llm.documents import is_held_out
from rayfold.llm.frames import repartition_if_small, materialize
from rayfold.llm.tables import read_table
from rayfold.llm.warc_files import read_archives
from rayfold.runtime import create_scratch_dir

TOKENIZER_FILE = "byte_bpe_50k.json"

# Spark sends Python workers Arrow batches of up to 64 MB, and each running task holds several copies off-heap.
ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 3 << 20

# Holdout splits, excluded from training so that accuracy can be measured: (number of folds, held-out fold).
LANGUAGE_FOLD = (5, 0)
TOXICITY_FOLD = (3, 1)

TOXICITY_THRESHOLD = 0.7

URL_RULES = (
    urls.Rule(urls.BLOCK, "net", "/"),
    urls.Rule(urls.ALLOW, "example.net", "/en/"),
    urls.Rule(urls.BLOCK, "example.com", "/de/"),
    urls.Rule(urls.ALLOW, "org", "/fr/"),
)

N_NEIGHBOURS = 20
QUERY_ID_MODULUS = 20


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cell (stratum), token count, calibrated sampling probability and `selected` flag.

    The sample contains half of the tokens, with source, language and topic shares rebalanced by temperature sampling.
    `misfit` is the largest remaining relative error between any of the cell's three shares and its target.
    """
    profiles = materialize(
        mixing.profile_documents(_read_documents(spark, data_dir), "doc_id"), "profiles"
    )
    return mixing.sample_mixture(profiles).drop("draw")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's perplexity under a model trained on the documents labelled high quality.

    `kept` is false for the worst 10% of each language.
    """
    high_quality_labels = read_table(spark, data_dir, "labels").filter("quality = 1")
    return quality.threshold_by_language(
        quality.score_perplexity(_read_documents(spark, data_dir), high_quality_labels)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 20% flagged as `held_out` are excluded from training."""
    docs = _read_documents(spark, data_dir)
    predictions = language.identify_languages(docs, fit_language_model(docs))
    return predictions.select(
        "doc_id",
        is_held_out(*LANGUAGE_FOLD).alias("held_out"),
        "lang_pred",
        "score",
        "code_bits",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC files beneath `spark.checkpoint.dir`, read them back, and list what they hold."""
    pages = repartition_if_small(read_table(spark, data_dir, "pages"), "page_id")
    return warc.list_pages(
        read_archives(warc.archive_pages(pages, create_scratch_dir(spark, "warc")))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked. URLs that match a rule train the classifier for the rest."""
    pages = read_table(spark, data_dir, "pages")
    return urls.classify_urls(
        pages, URL_RULES, urls.train_url_classifier(urls.apply_rules(pages, URL_RULES))
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passage spans. The `held_out` third is excluded from training."""
    docs = _read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out(*TOXICITY_FOLD))
    return toxicity.score_toxicity(
        docs, toxicity.train_toxicity_model(docs, labels)
    ).select(
        "doc_id",
        is_held_out(*TOXICITY_FOLD).alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "passages",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product of each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = neighbours.build_index(embeddings)
    queries = embeddings.filter(col("vec_id") % QUERY_ID_MODULUS == 0)
    return neighbours.search(
        index,
        queries,
        N_NEIGHBOURS,
        neighbours.estimate_candidate_count(index, queries, N_NEIGHBOURS),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group, ignoring whitespace."""
    dedup_results = exact_dedup.find_exact_duplicates(_read_documents(spark, data_dir))
    return dedup_results.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its connected component at Hamming distance <= 2."""
    dedup_results = near_dedup.find_near_duplicates(_read_documents(spark, data_dir))
    return dedup_results.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of up to 1,024 tokens and return the layout."""
    return build_sequence_layout(_read_documents(spark, data_dir))


def fit_language_model(docs: DataFrame) -> language.LanguageModel:
    """Train a language identification model on the declared languages of the documents outside the held-out fold."""
    return language.train_language_model(docs.filter(~is_held_out(*LANGUAGE_FOLD)))


def build_sequence_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return one row per packed chunk, with its token ids replaced by their CRC-32 checksum.

    The vocabulary is read from `tokenizer_dir`, which defaults to the local directory in the `TOKENIZER_DIR`
    environment variable.
    """
    tokenizer_dir = (
        tokenizer_dir or f"file://{Path(os.environ['TOKENIZER_DIR']).absolute()}"
    )
    chunks = packing.decompose_documents(docs, f"{tokenizer_dir}/{TOKENIZER_FILE}")
    checksum = crc32("token_ids").alias("ids_crc32")
    return packing.bucket_sequences(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def prepare_for_text_processing(docs: DataFrame) -> DataFrame:
    """Repartition small inputs across the cores, and set a small Arrow batch size unless the session has one set."""
    conf = docs.sparkSession.conf
    if conf.get(ARROW_BATCH_CONFIG_KEY, None) is None:
        conf.set(ARROW_BATCH_CONFIG_KEY, ARROW_BATCH_BYTES)
    return repartition_if_small(docs, "doc_id")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_for_text_processing(read_table(spark, data_dir, "documents"))
