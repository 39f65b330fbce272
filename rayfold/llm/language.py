"""Language identification using prediction by partial matching (PPM; Cleary and Witten 1984; Teahan 2000).

Spark counts byte contexts over all training text to build one context tree per language. Each text is then scored
against every tree without updating the counts, and the language with the shortest code length is predicted.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    shiftright,
    unhex,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType

from rayfold.llm.byte_grams import (
    N_SYMBOLS,
    UNITS_PER_BIT,
    explode_suffixes,
    count_ngrams,
    iter_ngram_windows,
    ngram_suffix,
)
from rayfold.llm.documents import UNDETERMINED, sanitized_text
from rayfold.llm.frames import (
    filter_most_frequent,
    materialize,
    make_unique_column_name,
)
from rayfold.llm.listed import join_on_key
from rayfold.llm.text_arrays import lengths_to_offsets
from rayfold.runtime import (
    collect_bounded,
    map_in_arrow,
    ship_package,
    create_local_df,
    default_partition_count,
)

MAX_LANGUAGES = 2000

# Target number of counts and costs per shard when joining contexts to n-grams.
SHARD_ENTRIES = 1 << 19

_PREDICTION_SCHEMA = "lang_pred string, score double, code_bits double"


class ContextTree:
    """Next-byte counts for each context of up to `order` bytes. A context's parent drops its oldest byte.

    Uses escape method C with exclusion (Moffat 1990): a context that has not seen the byte escapes to its parent,
    which then excludes the bytes that the child would have predicted.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        """`ngrams` must be sorted and, for each context present, include all n-grams of that context and its parent."""
        self.order = order
        self.grams = ngrams
        self.counts = counts
        self.contexts, starts, self.n_symbols = np.unique(
            ngrams >> 8, return_index=True, return_counts=True
        )
        self.totals = np.add.reduceat(counts, starts)
        counts_in_parent = np.zeros_like(counts)
        for length in range(2, order + 2):
            length_mask = ngrams >> 8 * length == 1
            counts_in_parent[length_mask] = counts[
                np.searchsorted(ngrams, ngram_suffix(ngrams[length_mask], length - 1))
            ]
        self.totals_in_parent = np.add.reduceat(counts_in_parent, starts)

    def including(self, entries: pa.Table) -> "ContextTree":
        """Return this tree extended with the `gram` and `count` entries of additional contexts."""
        if not entries:
            return self
        ngrams = np.concatenate([self.grams, entries["gram"].to_numpy()])
        counts = np.concatenate([self.counts, entries["count"].to_numpy()])
        sort_indices = np.argsort(ngrams, kind="stable")
        return ContextTree(ngrams[sort_indices], counts[sort_indices], self.order)

    def costs(self, ngrams: np.ndarray) -> np.ndarray:
        """Return `code_lengths` as fixed-point integers, so sums are independent of summation order."""
        return np.rint(self.code_lengths(ngrams) * UNITS_PER_BIT).astype(np.int64)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding `order` bytes."""
        bits = np.zeros(len(ngrams))
        is_coded = np.zeros(len(ngrams), bool)
        excluded_total = np.zeros(len(ngrams), np.int64)
        excluded_symbols = np.zeros(len(ngrams), np.int64)
        for length in range(self.order + 1, 0, -1):
            pending = np.flatnonzero(~is_coded)
            context_idx, has_context = _search_sorted(
                self.contexts, ngram_suffix(ngrams[pending], length) >> 8
            )
            pending = pending[has_context]
            context_idx = context_idx[has_context]
            ngram_idx, is_seen = _search_sorted(
                self.grams, ngram_suffix(ngrams[pending], length)
            )
            n_escapes = self.n_symbols[context_idx] - excluded_symbols[pending]
            weight = np.where(is_seen, self.counts[ngram_idx], n_escapes)
            total = self.totals[context_idx] - excluded_total[pending] + n_escapes
            # Both are 0 when all of a context's symbols are excluded, in which case the escape probability is 1.
            bits[pending] += np.log2(np.maximum(total, 1) / np.maximum(weight, 1))
            is_coded[pending] = is_seen
            excluded_total[pending] = self.totals_in_parent[context_idx]
            excluded_symbols[pending] = self.n_symbols[context_idx]
        bits[~is_coded] += np.log2(N_SYMBOLS - excluded_symbols[~is_coded])
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, in alphabetical order.

    If the trees hold only the frequent contexts, the `rare_contexts` DataFrame holds the `lang`, `gram` and `count`
    of the rest.
    """

    order: int
    trees: dict[str, ContextTree]
    rare_contexts: DataFrame | None = None

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return a (text, language) matrix of code lengths in bits, including the end-of-text marker."""
        if self.rare_contexts is not None:
            raise ValueError(
                "part of this model is a table, so only `identify_languages` can code texts with it"
            )
        total_costs = np.zeros((len(texts), len(self.trees)), np.int64)
        for window in iter_ngram_windows(texts, self.order + 1):
            encoded = pa.array(window.grams).dictionary_encode()
            unique_ngrams = encoded.dictionary.to_numpy()
            sort_indices = np.argsort(unique_ngrams)
            inverse_indices = np.argsort(sort_indices)[encoded.indices.to_numpy()]
            for lang_idx, tree in enumerate(self.trees.values()):
                costs = tree.costs(unique_ngrams[sort_indices])
                total_costs[window.rows, lang_idx] += np.add.reduceat(
                    costs.take(inverse_indices), window.starts
                )
        return total_costs / UNITS_PER_BIT


def train_language_model(
    docs: DataFrame, order: int = 3, max_entries: int = 2_000_000
) -> LanguageModel:
    """Train a model by counting contexts of up to `order` bytes in every `text` labelled with a `lang`.

    Rows with a null language or null or empty text are skipped; duplicate rows are each counted. Up to
    `max_entries` (context, byte) pairs, at about 20 bytes each, are broadcast. The remaining contexts, which are
    the rarest within their language, stay in a DataFrame and are joined in shards, giving identical results.
    """
    examples = docs.select(col("lang").cast("string"), "text").where(
        "lang IS NOT NULL AND text != ''"
    )
    ngrams = explode_suffixes(count_ngrams(examples, order + 1, ["lang"]), order + 1)
    context_window = Window.partitionBy("lang", shiftright("gram", 8))
    counts = ngrams.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    counts = materialize(
        counts.withColumn("context_total", F.sum("count").over(context_window)),
        "context-counts",
    )

    lang_totals = collect_bounded(
        counts.groupBy("lang").max("context_total"),
        MAX_LANGUAGES,
        "the list of languages",
    )
    with_totals = counts.join(
        broadcast(
            create_local_df(
                docs.sparkSession, lang_totals, "lang string, lang_total bigint"
            )
        ),
        "lang",
    )
    frequent = filter_most_frequent(
        with_totals, col("context_total") / col("lang_total"), max_entries
    )
    entries = frequent.select("lang", "gram", "count").toArrow()
    trees = {}
    for lang, _ in sorted(lang_totals):
        lang_entries = entries.filter(pc.field("lang") == lang).sort_by("gram")
        trees[lang] = ContextTree(
            lang_entries["gram"].to_numpy(), lang_entries["count"].to_numpy(), order
        )
    if len(entries) == counts.count():
        return LanguageModel(order, trees)
    rare = counts.join(
        frequent.select("lang", "gram"), ["lang", "gram"], "left_anti"
    ).select("lang", "gram", "count")
    return LanguageModel(order, trees, materialize(rare, "rare-contexts"))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language from its full text, returning `doc_id`, `lang_pred`, `score` and `code_bits`.

    The score is the predicted language's posterior probability under a uniform prior. Ties in code length are broken
    alphabetically. Texts that are null or contain no letters get `und`, a score of 0 and a null code length, as do
    all texts if the model has no languages. Empty input produces empty output.
    Long texts are processed in bounded windows, duplicate rows are each scored, and other columns are ignored.
    """
    if model.rare_contexts is not None:
        return _predict_with_joins(docs, col("doc_id"), model).selectExpr(
            "key AS doc_id", "guess.*"
        )
    return docs.select("doc_id", _predict_language(docs, model).alias("guess")).select(
        "doc_id", "guess.*"
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Return the rows, unmodified, that `identify_languages` assigns a language with at least `min_score`."""
    prediction_name = make_unique_column_name(docs, "guess")
    prediction = col(prediction_name)
    is_identified = prediction["code_bits"].isNotNull() & (
        prediction["score"] >= min_score
    )
    if model.rare_contexts is not None:
        digest = unhex(sha2(sanitized_text(), 256))
        dropped = (
            _predict_with_joins(docs, digest, model)
            .toDF("key", prediction_name)
            .where(~is_identified)
        )
        return join_on_key(
            docs,
            digest,
            materialize(dropped.select("key").distinct(), "unidentified"),
            "left_anti",
        )
    return (
        docs.withColumn(prediction_name, _predict_language(docs, model))
        .where(is_identified)
        .drop(prediction_name)
    )


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    ship_package(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        languages = list(broadcast_model.value.trees)
        bits = (
            broadcast_model.value.code_lengths(texts)
            if languages
            else np.zeros((len(texts), 1))
        )
        return _select_best_languages(bits, has_letter, languages)

    # Marked nondeterministic so the optimizer won't duplicate this expensive UDF in filters or push it below a repartition.
    return predict.asNondeterministic()(sanitized_text(), _has_letter())


def _select_best_languages(
    bits: np.ndarray, has_letter: pa.Array, languages: list[str]
) -> pa.StructArray:
    is_undetermined = ~has_letter.to_numpy(zero_copy_only=False) | (not languages)
    min_bits = bits.min(axis=1)
    best_idx = np.where(is_undetermined, len(languages), bits.argmin(axis=1))
    score = np.where(
        is_undetermined, 0.0, 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
    )
    columns = [
        pa.array([*languages, UNDETERMINED]).take(best_idx),
        score,
        pa.array(min_bits, mask=is_undetermined),
    ]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "code_bits"])


def _predict_with_joins(
    docs: DataFrame, key: Column, model: LanguageModel
) -> DataFrame:
    """Return each row's `key` and prediction (`guess`) for a model with a `rare_contexts` DataFrame.

    The most frequent n-grams would be hot keys in a join with the texts, so their costs are broadcast, up to as
    many costs as the trees have entries. All other n-grams are joined.
    """
    languages = list(model.trees)
    costs = materialize(_compute_ngram_costs(docs, model), "gram-costs")
    n_hot = sum(len(tree.grams) for tree in model.trees.values()) // len(languages)
    segments = materialize(
        _sum_hot_ngram_costs(
            docs, key, filter_most_frequent(costs, col("count"), n_hot), model
        ),
        "hot-costs",
    )
    rare_costs = segments.select("row_no", explode("rare").alias("gram")).join(
        costs.hint("merge"), "gram"
    )
    partial_costs = segments.drop("rare").unionByName(
        rare_costs.select("row_no", "costs"), allowMissingColumns=True
    )
    cost_sums = array(
        *(F.sum(col("costs")[lang_idx]) for lang_idx in range(len(languages)))
    ).alias("costs")
    totals = partial_costs.groupBy("row_no").agg(
        F.max("key").alias("key"), F.max("has_letter").alias("has_letter"), cost_sums
    )

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(total_costs: pa.Array, has_letter: pa.Array) -> pa.Array:
        return _select_best_languages(
            _to_matrix(total_costs, len(languages)) / UNITS_PER_BIT,
            has_letter,
            languages,
        )

    return totals.select(
        "key", predict.asNondeterministic()("costs", "has_letter").alias("guess")
    )


def _compute_ngram_costs(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each distinct `gram` in the texts with its `count` and per-language `costs`.

    Each shard of n-grams is joined to the rare contexts of their suffixes, which are added to the trees for scoring.
    """
    spark, length = docs.sparkSession, model.order + 1
    ngrams = materialize(
        count_ngrams(docs.select(lit(0).alias("corpus"), "text"), length, ["corpus"]),
        "gram-counts",
    )
    n_entries = ngrams.count() * len(model.trees) + model.rare_contexts.count()
    context = shiftright("gram", 8)
    shard = pmod(
        xxhash64(context),
        lit(max(default_partition_count(spark), n_entries // SHARD_ENTRIES)),
    ).alias("shard")
    required_contexts = (
        explode_suffixes(ngrams.select(shard, "gram"), length)
        .select("shard", context.alias("context"))
        .distinct()
    )
    entries = required_contexts.join(
        model.rare_contexts.withColumn("context", context).hint("merge"), "context"
    ).drop("context")
    broadcast_trees = spark.sparkContext.broadcast(model.trees)

    def score_shard(shard_ngrams: pa.Table, rare_entries: pa.Table) -> pa.Table:
        shard_ngrams = shard_ngrams.select(["gram", "count"]).sort_by("gram")
        trees = (
            tree.including(rare_entries.filter(pc.equal(rare_entries["lang"], lang)))
            for lang, tree in broadcast_trees.value.items()
        )
        costs = np.column_stack(
            [tree.costs(shard_ngrams["gram"].to_numpy()) for tree in trees]
        )
        return shard_ngrams.append_column("costs", _to_list_array(costs))

    shards = (
        ngrams.select(shard, "gram", "count")
        .groupBy("shard")
        .cogroup(entries.groupBy("shard"))
    )
    return shards.applyInArrow(score_shard, "gram long, count long, costs array<long>")


def _sum_hot_ngram_costs(
    docs: DataFrame, key: Column, hot_ngrams: DataFrame, model: LanguageModel
) -> DataFrame:
    """For each bounded segment of each text, sum the `costs` of its hot n-grams and list the others in `rare`."""
    length = model.order + 1
    hot_table = hot_ngrams.select("gram", "costs").toArrow()
    padded_costs = np.pad(
        _to_matrix(hot_table["costs"], len(model.trees)), [(0, 1), (0, 0)]
    ).T.copy()
    broadcast_costs = docs.sparkSession.sparkContext.broadcast(
        (pd.Index(hot_table["gram"].to_numpy()), padded_costs)
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot_index, costs_by_lang = broadcast_costs.value
        for batch in batches:
            for window in iter_ngram_windows(batch["text"], length):
                indices = hot_index.get_indexer(window.grams)
                costs = np.column_stack(
                    [
                        np.add.reduceat(lang_costs.take(indices), window.starts)
                        for lang_costs in costs_by_lang
                    ]
                )
                n_rare = np.add.reduceat(indices < 0, window.starts)
                rare_ngrams = pa.ListArray.from_arrays(
                    lengths_to_offsets(n_rare), window.grams[indices < 0]
                )
                rows = batch.drop_columns("text")[window.rows]
                yield rows.append_column("costs", _to_list_array(costs)).append_column(
                    "rare", rare_ngrams
                )

    indexed_docs = docs.select(
        monotonically_increasing_id().alias("row_no"),
        key.alias("key"),
        _has_letter().alias("has_letter"),
        sanitized_text().alias("text"),
    )
    schema = (
        indexed_docs.schema[:-1]
        .add("costs", ArrayType(LongType()))
        .add("rare", ArrayType(LongType()))
    )
    return map_in_arrow(indexed_docs, score_batches, schema)


def _has_letter() -> Column:
    return sanitized_text().rlike(r"\p{L}")


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(-1, width)


def _search_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return indices, sorted_values[indices] == targets
