"""Perplexity-based quality filtering, using a per-language threshold and n-gram model trained on trusted text."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    nvl,
    rint,
    shiftright,
)

from rayfold.llm.byte_grams import UNITS_PER_BIT, count_ngrams, iter_ngram_windows
from rayfold.llm.documents import UNDETERMINED, sanitized_text
from rayfold.llm.frames import (
    join_skewed_lookup,
    broadcast_if_small,
    filter_most_frequent,
    materialize,
)
from rayfold.llm.kneser_ney import estimate_model, compute_ngram_probabilities
from rayfold.llm.listed import join_on_key
from rayfold.llm.text_arrays import group_batches, lengths_to_offsets
from rayfold.operators.ordered import running_sums
from rayfold.runtime import map_in_arrow

# Quantiles are computed from a histogram of all documents with this many bins per bit of cross-entropy.
BINS_PER_BIT = 10_000

_BLOCK_BITS = 6
_ROW_COLUMNS = ("row_no", "doc_id", "lang")
_CHUNK_COST_SCHEMA = (
    "row_no long, doc_id long, lang string, n_symbols long, cost long, rare array<long>"
)


def score_perplexity(
    docs: DataFrame,
    trusted_ids: DataFrame,
    order: int = 5,
    max_hot_ngrams: int = 1 << 18,
) -> DataFrame:
    """Return each row's `doc_id`, `lang`, `trusted`, `n_symbols` (bytes plus end marker) and per-symbol `perplexity`.

    Each language's model is trained on all of its documents whose `doc_id` is in `trusted_ids`. A null language is
    mapped to `und`. If a language has no trusted text, all of its perplexities are 256. Null text is treated as empty
    and scored on the end marker alone. Rows with null or duplicate ids are still counted and scored, and empty input
    produces empty output. Texts are never truncated, and other columns are ignored regardless of their names.

    N-gram costs (negative log probabilities) are looked up by joining with the model. Up to `max_hot_ngrams` of the
    most frequent n-grams are broadcast, as they would skew a join with the documents. The rest use a partitioned join.
    """
    trusted_ids = materialize(
        trusted_ids.select(col("doc_id").cast("bigint")).distinct(), "trusted-ids"
    )
    lang = nvl(col("lang").cast("string"), lit(UNDETERMINED)).alias("lang")
    texts = docs.select(col("doc_id").cast("bigint"), lang, "text")

    grouped_counts = count_ngrams(
        _add_trusted_flag(texts, trusted_ids), order, ["lang", "trusted"]
    ).groupBy("lang", "gram")
    counts = grouped_counts.agg(
        F.sum("count").alias("count"),
        expr("sum(count) FILTER (WHERE trusted) AS trusted_count"),
    )
    counts = materialize(counts, "gram-counts")
    model = estimate_model(
        counts.selectExpr("lang", "gram", "trusted_count AS count").dropna(), order
    )
    cost = rint(-log2("probability") * UNITS_PER_BIT).cast("bigint").alias("cost")
    costs = counts.join(
        compute_ngram_probabilities(counts, model, order), ["lang", "gram"]
    )
    costs = materialize(costs.select("lang", "gram", "count", cost), "gram-costs")

    hot_ngrams = filter_most_frequent(costs, col("count"), max_hot_ngrams)
    chunk_costs = materialize(
        _sum_hot_ngram_costs(texts, hot_ngrams, order), "hot-costs"
    )
    rare_costs = chunk_costs.select(
        "row_no", "lang", explode("rare").alias("gram")
    ).join(costs, ["lang", "gram"])
    hot_costs = _add_trusted_flag(chunk_costs.drop("rare"), trusted_ids)
    partial_costs = hot_costs.unionByName(
        rare_costs.select("row_no", "cost"), allowMissingColumns=True
    )
    return (
        partial_costs.groupBy("row_no")
        .agg(
            *(F.max(name).alias(name) for name in (*_ROW_COLUMNS[1:], "trusted")),
            F.sum("n_symbols").alias("n_symbols"),
            F.pow(2, F.sum("cost") / F.sum("n_symbols") / UNITS_PER_BIT).alias(
                "perplexity"
            ),
        )
        .drop("row_no")
    )


def threshold_by_language(scores: DataFrame, keep_quantile: float = 0.9) -> DataFrame:
    """Add the per-language `max_perplexity` threshold and a `kept` flag to the output of `score_perplexity`.

    The threshold is the lowest perplexity that keeps `keep_quantile` of all the language's documents, rounded up to a
    histogram bin edge. Documents with equal perplexity are always kept or dropped together.
    """
    if not 0 < keep_quantile <= 1:
        raise ValueError(f"the quantile must lie in (0, 1], not {keep_quantile}")
    scores = materialize(scores.drop("max_perplexity", "kept"), "perplexities")
    histogram = scores.groupBy(
        "lang", (floor(log2("perplexity") * BINS_PER_BIT) + 1).alias("edge")
    ).count()
    cumulative_counts = running_sums(
        histogram,
        ["lang"],
        shiftright("edge", _BLOCK_BITS),
        ["edge"],
        {"n_so_far": "count"},
    )
    lang_counts = broadcast_if_small(
        scores.groupBy("lang").agg(count("*").alias("n_documents"))
    )
    candidate_bins = cumulative_counts.join(lang_counts, "lang").where(
        col("n_so_far") / col("n_documents") >= keep_quantile
    )
    thresholds = candidate_bins.groupBy("lang").agg(
        F.pow(2, F.min("edge") / BINS_PER_BIT).alias("max_perplexity")
    )
    joined = join_skewed_lookup(scores, materialize(thresholds, "thresholds"), "lang")
    return joined.select(
        *scores.columns, "max_perplexity", expr("perplexity <= max_perplexity AS kept")
    )


def _add_trusted_flag(df: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    return join_on_key(
        df, col("doc_id"), trusted_ids.withColumn("trusted", lit(True)), "left"
    ).fillna(False)


def _sum_hot_ngram_costs(
    texts: DataFrame, hot_ngrams: DataFrame, order: int
) -> DataFrame:
    """For each bounded-size chunk of text, sum the `cost` of its hot n-grams and list the others in `rare`."""
    hot_costs = (
        hot_ngrams.select("lang", "gram", "cost")
        .toArrow()
        .to_pandas()
        .set_index("gram")
    )
    hot_costs_bc = texts.sparkSession.sparkContext.broadcast(
        {lang: group["cost"] for lang, group in hot_costs.groupby("lang")}
    )

    def compute_chunk_costs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (lang,), batch in group_batches(batches, ["lang"]):
            lang_costs = hot_costs_bc.value.get(lang.as_py(), pd.Series(dtype=np.int64))
            costs_with_default = np.append(lang_costs.to_numpy(), 0)
            for window in iter_ngram_windows(batch["text"], order):
                indices = lang_costs.index.get_indexer(window.grams)
                n_rare = np.add.reduceat(indices < 0, window.starts)
                chunk_columns = {
                    "n_symbols": np.diff(window.starts, append=len(indices)),
                    "cost": np.add.reduceat(
                        costs_with_default.take(indices), window.starts
                    ),
                    "rare": pa.ListArray.from_arrays(
                        lengths_to_offsets(n_rare), window.grams[indices < 0]
                    ),
                }
                yield pa.record_batch(
                    {name: batch[name][window.rows] for name in _ROW_COLUMNS}
                    | chunk_columns
                )

    numbered_texts = texts.select(
        monotonically_increasing_id().alias("row_no"),
        *_ROW_COLUMNS[1:],
        sanitized_text().alias("text"),
    )
    return map_in_arrow(numbered_texts, compute_chunk_costs, _CHUNK_COST_SCHEMA)
