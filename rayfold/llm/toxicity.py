"""Detect toxic passages as maximal scoring segments of token log-odds, tested with extreme-value statistics.

Each token is scored by its log-odds of occurring in toxic rather than clean documents, under a Dirichlet prior (Monroe,
Colaresi and Quinn 2008). A linear scan finds all maximal segments of a text, so a short toxic passage is not diluted
by a long document. In clean text of n tokens, segments that exceed the minimum reported score by s occur about
`rate * n * exp(-decay * s)` times (Karlin and Altschul 1990). This expected count (E-value) measures a passage's
significance, and the passages are combined into the document's probability of being toxic.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    arrow_udf,
    col,
    collect_list,
    concat,
    exp,
    explode_outer,
    get,
    greatest,
    inline,
    lit,
    log,
    log1p,
    lower,
    nvl,
    pmod,
    regexp_replace,
    sequence,
    sha2,
    size,
    split,
    sqrt,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from rayfold.llm.documents import document_key, sanitized_text
from rayfold.llm.frames import join_skewed_lookup, filter_most_frequent, materialize
from rayfold.llm.listed import join_on_key
from rayfold.llm.segments import find_high_scoring_segments
from rayfold.llm.text_arrays import (
    group_batches,
    split_batches_by_bytes,
    to_byte_buffer,
)
from rayfold.llm.words import SEPARATOR, Alphabet, Tokens
from rayfold.operators.joins import bloom_filter_by_keys
from rayfold.runtime import map_in_arrow, ship_package

# Calibration uses out-of-fold scores: each training document is scored with log-odds fitted on the other folds.
N_FOLDS = 4

# Prefix length for stemming. A word too rare to score reliably can use the stem it shares with its other forms.
STEM_LENGTH = 5

# Fixed-point scale for log-odds. They are summed as integers so that ties between segments are exact.
UNITS_PER_NAT = 1000

# Minimum Jaccard similarity of shingles for two texts to count as near-duplicates.
MIN_SIMILARITY = 0.8

MAX_BATCH_BYTES = 4 << 20

_SHINGLE_WORDS = 5
_SCAN_SCHEMA = "n_tokens bigint, segments array<struct<start: bigint, end: bigint, log_odds: double>>"


@dataclass(frozen=True)
class ScoringConfig:
    """Parameters for scoring tokens and segments. Scores are in nats.

    The prior adds `prior_count` pseudo-documents per term, split between the classes in proportion to their sizes.
    A term's log-odds are reduced by `min_effect` and by `standard_errors` standard errors, then floored at zero. Each
    token incurs a `token_cost` penalty, so segments end where the evidence does. Segments scoring below `min_segment`
    are ignored. Up to `max_terms` of the most frequent terms are broadcast. The rest are joined to the texts that
    contain them, which gives the same result.
    """

    prior_count: float = 2.0
    standard_errors: float = 2.0
    min_effect: float = 0.5
    token_cost: float = 0.01
    min_segment: float = 0.25
    max_terms: int = 200_000


@dataclass(frozen=True)
class Lexicon:
    """Words and stems that indicate toxicity. `log_odds` has one column per held-out fold, then one for all data."""

    terms: pa.Array
    log_odds: np.ndarray
    scoring: ScoringConfig
    alphabet: Alphabet

    def including(self, entries: pa.StructArray) -> "Lexicon":
        """Return this lexicon extended with `(term, log_odds)` entries, which may contain duplicates."""
        if not len(entries):
            return self
        log_odds = (
            pc.list_flatten(entries.field("log_odds"))
            .to_numpy()
            .reshape(-1, N_FOLDS + 1)
        )
        terms = pa.concat_arrays(
            [self.terms, entries.field("term").cast(self.terms.type)]
        )
        return replace(self, terms=terms, log_odds=np.vstack([self.log_odds, log_odds]))

    def scan(self, texts: pa.Array, folds: np.ndarray) -> pa.StructArray:
        """Return the token count and high-scoring segments of each lowercased text, with offsets in code points."""
        data, offsets = to_byte_buffer(texts)
        starts, ends, token_offsets, tokens = self.alphabet.split(texts)
        n_tokens = np.diff(token_offsets)
        scores = self._token_scores(tokens, np.repeat(folds, n_tokens))

        segments = [[] for _ in texts]
        last_row, byte_pos, char_pos = None, 0, 0
        for row, segment in find_high_scoring_segments(
            scores, token_offsets, round(self.scoring.min_segment * UNITS_PER_NAT)
        ):
            if row != last_row:
                last_row = row
                byte_pos = offsets[row]
                char_pos = 0
            start = char_pos + _count_code_points(
                data[byte_pos : starts[segment.start]]
            )
            byte_pos = ends[segment.stop - 1]
            char_pos = start + _count_code_points(
                data[starts[segment.start] : byte_pos]
            )
            segments[row].append((start, char_pos, segment.score / UNITS_PER_NAT))
        segments_type = pa.list_(
            pa.struct(
                {"start": pa.int64(), "end": pa.int64(), "log_odds": pa.float64()}
            )
        )
        return pa.StructArray.from_arrays(
            [n_tokens, pa.array(segments, segments_type)], ["n_tokens", "segments"]
        )

    def _token_scores(self, tokens: pa.Array, folds: np.ndarray) -> np.ndarray:
        known_stems = pc.if_else(
            pc.ends_with(self.terms, "-"), pc.utf8_rtrim(self.terms, "-"), None
        )
        term_indices = pc.index_in(tokens, self.terms), pc.index_in(
            _stem_words(tokens), known_stems
        )
        padded_log_odds = np.vstack([self.log_odds, np.zeros(N_FOLDS + 1)])
        quantized = np.rint(
            (padded_log_odds - self.scoring.token_cost) * UNITS_PER_NAT
        ).astype(np.int32)
        word_scores, stem_scores = (
            quantized.take(idx.fill_null(-1).to_numpy() * (N_FOLDS + 1) + folds)
            for idx in term_indices
        )
        return np.maximum(word_scores, stem_scores)


@dataclass(frozen=True)
class TailDistribution:
    """Null distribution of segment scores in clean text.

    Segments reach `min_segment` at `rate` per token, and higher scores follow an exponential tail with rate `decay`.
    """

    rate: float
    decay: float
    min_segment: float

    def surprise(self, segment: Column) -> Column:
        """Return -log of the E-value: the expected number of segments at least this high in `n_tokens` clean tokens."""
        return self.decay * (segment["log_odds"] - self.min_segment) - log(
            self.rate * col("n_tokens")
        )

    def evidence(self) -> Column:
        """Aggregate a text's `segments` into a single feature: log(1 + log(1 + sum of inverse E-values))."""

        def log_add_exp(left: Column, right: Column) -> Column:
            return greatest(left, right) + log1p(exp(-F.abs(left - right)))

        return log1p(
            aggregate(transform("segments", self.surprise), lit(0.0), log_add_exp)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Term scores, the null distribution of segment scores, and the logistic calibration from evidence to probability.

    `lexicon` holds the frequent terms. The `rare_terms` DataFrame holds the `term` and `log_odds` of the rest.
    """

    lexicon: Lexicon
    rare_terms: DataFrame
    tail: TailDistribution
    intercept: float
    slope: float


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, scoring: ScoringConfig = ScoringConfig()
) -> ToxicityModel:
    """Train on the documents whose `doc_id` has `toxic` 0 or 1 in `labels`. Other values and nulls are ignored.

    An id with both labels is treated as toxic. Exact duplicates and most near-duplicates are removed, since many
    copies of one toxic document would otherwise make all of its words look toxic. A document is dropped only if a
    retained one has the same label and either the same words or a verified five-word shingle similarity of at least
    `MIN_SIMILARITY`. If either class has no examples, no term is scored and every text gets the same probability.
    """
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    valid_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy(doc_id)
        .agg(F.max(col("toxic") == 1).alias("toxic"))
    )
    alphabet = Alphabet.of(docs.sparkSession)
    examples = _deduplicate_examples(
        docs.select(doc_id, "text"), valid_labels, alphabet
    )

    lexicon, rare_terms = _fit_term_scores(examples, scoring, alphabet)
    scans = _scan_segments(examples, lexicon, rare_terms).select("toxic", "scan.*")
    scans = materialize(scans, "example-segments")
    tail = _fit_tail(scans.filter("NOT toxic"), scoring.min_segment)
    histogram = scans.groupBy(F.round(tail.evidence(), 2), "toxic").count().collect()
    intercept, slope = _fit_logistic(
        *np.array(sorted(histogram), float).reshape(-1, 3).T
    )
    return ToxicityModel(lexicon, rare_terms, tail, intercept, slope)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, max_expected: float = 0.05
) -> DataFrame:
    """Return `doc_id`, `text`, the toxicity probability (`score`) and the significant `passages` for each row.

    A passage is significant if its E-value (`expected`) for clean text of the same length is at most `max_expected`.
    Each passage has zero-based `start` and `end` offsets in code points, and its `log_odds`. Texts that are null,
    empty or have no segments get the minimum score and no passages. Rows with null or duplicate ids are scored
    normally, and empty input gives empty output. Long texts are not truncated, and other columns are ignored
    regardless of their names.
    """
    texts = docs.select(
        "doc_id", sanitized_text().alias("text"), lit(N_FOLDS).alias("fold")
    )
    scans = _scan_segments(texts, model.lexicon, model.rare_terms).select(
        "doc_id", "text", "scan.*"
    )
    segments = transform(
        "segments",
        lambda segment: segment.withField(
            "expected", exp(-model.tail.surprise(segment))
        ),
    )
    passages = F.filter(segments, lambda passage: passage["expected"] <= max_expected)
    score = 1 / (1 + exp(-model.intercept - model.slope * model.tail.evidence()))
    return scans.select(
        "doc_id", "text", score.alias("score"), passages.alias("passages")
    )


def explode_passages(scores: DataFrame) -> DataFrame:
    """Explode `score_toxicity` output to one row per passage, with its text in `passage`, for review or redaction."""
    spans = scores.select("doc_id", "text", inline("passages"))
    return spans.selectExpr(
        "* EXCEPT (text)", "substring(text, start + 1, end - start) AS passage"
    )


def _lowercase_text() -> Column:
    """Lowercase the text and append a space, preserving code point offsets."""
    # The dotted capital I is the only letter that expands to multiple code points when lowercased.
    return concat(lower(F.replace(sanitized_text(), lit("\u0130"), lit("I"))), lit(" "))


def _normalized_text() -> Column:
    """Lowercase the text and replace non-alphanumeric characters with spaces."""
    return regexp_replace(_lowercase_text(), SEPARATOR, " ")


def _split_words() -> Column:
    return array_remove(split(_normalized_text(), " "), "")


def _tokenize_texts(
    texts: DataFrame, alphabet: Alphabet, *passthrough_cols: str
) -> DataFrame:
    """Return `passthrough_cols` and the same `words` as `_split_words`, tokenized per Arrow batch without a regex."""
    broadcast_alphabet = texts.sparkSession.sparkContext.broadcast(alphabet)
    schema = StructType(
        [
            *texts.select(*passthrough_cols).schema,
            *StructType.fromDDL("words array<string>"),
        ]
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, MAX_BATCH_BYTES):
            tokens = broadcast_alphabet.value.split(batch["text"])
            words = pa.ListArray.from_arrays(
                tokens.before_text.astype(np.int32), tokens.words
            )
            yield batch.select(passthrough_cols).append_column("words", words)

    return map_in_arrow(
        texts.select(*passthrough_cols, _lowercase_text().alias("text")),
        tokenize_batches,
        schema,
    )


def _shingle_count() -> Column:
    return greatest(size("words") - _SHINGLE_WORDS + 1, lit(1))


def _shingle_hashes() -> Column:
    """Hash each shingle of `words`. Two texts share a MinHash with probability equal to their Jaccard similarity."""
    starts = sequence(lit(1), _shingle_count())
    return transform(
        starts, lambda start: xxhash64(F.slice("words", start, _SHINGLE_WORDS))
    )


def _compute_minhash(texts: DataFrame, *keys: str) -> DataFrame:
    """Group texts by `keys` and return each group's text `count` and minimum shingle hash (MinHash) as `shingle`.

    Spark interprets the array lambda in `_shingle_hashes` but uses codegen for this aggregation. Only the aggregated
    result is shuffled.
    """
    positions = texts.select(
        *keys,
        "words",
        explode_outer(sequence(lit(0), _shingle_count() - 1)).alias("place"),
    )
    shingle_hash = xxhash64(
        *(get("words", col("place") + offset) for offset in range(_SHINGLE_WORDS))
    )
    return positions.groupBy(*keys).agg(
        F.min(shingle_hash).alias("shingle"), F.expr("count_if(place = 0) AS count")
    )


def _deduplicate_examples(
    texts: DataFrame, labels: DataFrame, alphabet: Alphabet | None = None
) -> DataFrame:
    """Return the deduplicated labelled texts, with `toxic` and a MinHash-based `fold` that similar texts tend to share."""
    key = document_key()
    labelled = join_on_key(texts, col("doc_id"), labels).withColumn("key", key)
    labelled = _tokenize_texts(
        labelled, alphabet or Alphabet.of(texts.sparkSession), "key", "toxic"
    )
    digest = unhex(sha2(array_join("words", " "), 256))
    signatures = _compute_minhash(
        labelled.withColumn("digest", digest), "key", "toxic", "digest"
    )
    unique = signatures.groupBy("toxic", "digest", "shingle").agg(
        F.min(struct("key", "count")).alias("first")
    )
    unique = materialize(
        unique.selectExpr(
            "first.*", "toxic", "shingle", "xxhash64(shingle, toxic) AS bucket"
        ),
        "distinct",
    )

    collision_buckets = materialize(
        unique.groupBy("bucket").count().filter("count > 1").select("bucket"), "buckets"
    )
    candidates = join_on_key(
        texts,
        key,
        materialize(
            join_skewed_lookup(unique, collision_buckets, "bucket").select(
                "key", "bucket"
            ),
            "suspects",
        ),
    )
    candidates = candidates.select(
        key.alias("key"), "bucket", _split_words().alias("words")
    )
    duplicate_keys = _find_near_duplicate_keys(
        candidates.select(
            "key", "bucket", array_distinct(_shingle_hashes()).alias("shingles")
        )
    )

    fold = pmod(F.hash("shingle"), lit(N_FOLDS)).alias("fold")
    retained = materialize(
        unique.join(duplicate_keys, "key", "left_anti").select(
            "key", "toxic", fold, "count"
        ),
        "examples",
    )
    examples = join_on_key(texts, key, retained.filter("count = 1"))
    repeated_keys = retained.filter("count > 1")
    return (
        examples
        if repeated_keys.isEmpty()
        else examples.union(join_on_key(texts, key, repeated_keys).distinct())
    )


def _find_near_duplicate_keys(candidates: DataFrame) -> DataFrame:
    """Return the `key` of each candidate whose `shingles` confirm it as a near-duplicate of a retained candidate.

    The smallest key in each `bucket` is retained as its representative. The other members are compared only with it,
    so the work is linear in the bucket size. Non-matching members may still be duplicates of each other, so they are
    split into finer buckets by a MinHash with a new seed until no bucket has more than one member.
    """
    candidates = materialize(candidates, "shingles")
    duplicate_keys = candidates.select("key").limit(0)
    for seed in count():
        buckets = candidates.groupBy("bucket").agg(
            F.min("key").alias("key"), F.count("*").alias("n_members")
        )
        representatives = candidates.join(
            buckets.filter("n_members > 1").select("key"), "key", "left_semi"
        )
        representatives = materialize(
            representatives.selectExpr("bucket", "key AS leader", "shingles AS model"),
            "leaders",
        )
        if representatives.isEmpty():
            return duplicate_keys
        pairs = join_skewed_lookup(candidates, representatives, "bucket").filter(
            "key != leader"
        )
        pairs = pairs.withColumn("n_shared", size(array_intersect("shingles", "model")))
        is_dissimilar = (
            F.expr("n_shared / (size(shingles) + size(model) - n_shared)")
            < MIN_SIMILARITY
        )
        compared = materialize(
            pairs.select(
                "key", "bucket", when(is_dissimilar, col("shingles")).alias("shingles")
            ),
            "shingles",
        )
        duplicate_keys = duplicate_keys.union(
            compared.filter("shingles IS NULL").select("key")
        )
        sub_bucket = F.expr(
            f"xxhash64(bucket, array_min(transform(shingles, shingle -> xxhash64(shingle, {seed}))))"
        )
        candidates = compared.filter("shingles IS NOT NULL").withColumn(
            "bucket", sub_bucket
        )


def _stem_words(words: pa.Array) -> pa.Array:
    return pc.utf8_slice_codeunits(words, 0, STEM_LENGTH)


def _count_terms(tokens: Tokens) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield a batch's distinct words with their document frequencies, then the same for their stems."""
    n_texts = len(tokens.before_text) - 1
    text_indices = np.repeat(np.arange(n_texts), np.diff(tokens.before_text))
    words = tokens.words.dictionary_encode()
    stems = pc.binary_join_element_wise(
        _stem_words(words.dictionary), "", "-"
    ).dictionary_encode()
    word_indices = words.indices.to_numpy()
    for terms, term_indices in (
        (words.dictionary, word_indices),
        (stems.dictionary, stems.indices.to_numpy()[word_indices]),
    ):
        pairs = np.sort(text_indices * len(terms) + term_indices)
        distinct_pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        yield terms, np.bincount(distinct_pairs % len(terms))


def _extract_terms(texts: DataFrame, alphabet: Alphabet, *group_cols: str) -> DataFrame:
    """Return each word and stem (`term`) with its document frequency (`n_texts`), grouped by `group_cols`.

    Counts are partial aggregates per batch, so a term has a separate row for each batch that it appears in.
    """
    broadcast_alphabet = texts.sparkSession.sparkContext.broadcast(alphabet)
    schema = StructType(
        [
            *texts.select(*group_cols).schema,
            *StructType.fromDDL("term string, n_texts bigint"),
        ]
    )

    def count_batch_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for key_values, group in group_batches(
            split_batches_by_bytes(batches, MAX_BATCH_BYTES), group_cols
        ):
            for terms, n_texts in _count_terms(
                broadcast_alphabet.value.split(group["text"])
            ):
                key_arrays = (pa.repeat(value, len(terms)) for value in key_values)
                yield pa.record_batch([*key_arrays, terms, n_texts], names=schema.names)

    return map_in_arrow(
        texts.select(*group_cols, _lowercase_text().alias("text")),
        count_batch_terms,
        schema,
    )


def _fit_term_scores(
    examples: DataFrame, scoring: ScoringConfig, alphabet: Alphabet
) -> tuple[Lexicon, DataFrame]:
    terms = _extract_terms(examples, alphabet, "toxic", "fold")
    count_exprs = {
        f"{name}_{held_out_fold}": F.sum(
            when(in_class & (col("fold") != held_out_fold), col("n_texts")).otherwise(0)
        )
        for held_out_fold in range(N_FOLDS + 1)
        for name, in_class in (("toxic", col("toxic")), ("clean", ~col("toxic")))
    }
    counts = terms.groupBy("term").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    counts = materialize(counts, "term-counts")
    totals = counts.agg(
        *(nvl(F.sum(name), lit(0)).alias(name) for name in count_exprs)
    ).first()

    def estimate_log_odds(held_out_fold: int) -> Column:
        toxic_col = f"toxic_{held_out_fold}"
        clean_col = f"clean_{held_out_fold}"
        if not (totals[toxic_col] and totals[clean_col]):
            return lit(0.0)
        prior_per_count = scoring.prior_count / (totals[toxic_col] + totals[clean_col])
        n_toxic, n_clean = (
            col(name) + prior_per_count * totals[name]
            for name in (toxic_col, clean_col)
        )
        estimate = log(n_toxic / totals[toxic_col]) - log(n_clean / totals[clean_col])
        margin_of_error = scoring.standard_errors * sqrt(1 / n_toxic + 1 / n_clean)
        return greatest(estimate - margin_of_error - scoring.min_effect, lit(0.0))

    scored = counts.withColumn(
        "log_odds", array(*map(estimate_log_odds, range(N_FOLDS + 1)))
    ).filter("array_max(log_odds) > 0")
    scored = materialize(
        scored.select("term", "log_odds", col(f"toxic_{N_FOLDS}").alias("count")),
        "term-scores",
    )
    frequent_terms = filter_most_frequent(scored, col("count"), scoring.max_terms)
    entries = (
        frequent_terms.select(struct("term", "log_odds"))
        .toArrow()
        .column(0)
        .combine_chunks()
    )
    lexicon = Lexicon(
        pa.array([], pa.string()), np.zeros((0, N_FOLDS + 1)), scoring, alphabet
    ).including(entries)
    return lexicon, materialize(
        scored.join(frequent_terms, "term", "left_anti").drop("count"), "rare-terms"
    )


def _add_rare_terms(
    docs: DataFrame, rare_terms: DataFrame, alphabet: Alphabet
) -> DataFrame:
    """Add a `rare` column with the rare-term entries found in each text, or null. Duplicate texts share one list."""
    if rare_terms.isEmpty():
        return docs.withColumn(
            "rare", lit(None).cast(f"array<{rare_terms.schema.simpleString()}>")
        )
    digest = unhex(sha2(sanitized_text(), 256))
    terms = _extract_terms(docs.withColumn("digest", digest), alphabet, "digest").drop(
        "n_texts"
    )
    candidates = bloom_filter_by_keys(terms, rare_terms, "term")
    matched = join_skewed_lookup(
        materialize(candidates.distinct(), "held-terms"), rare_terms, "term"
    )
    term_lists = materialize(
        matched.groupBy("digest").agg(
            collect_list(struct("term", "log_odds")).alias("rare")
        ),
        "term-lists",
    )
    return join_on_key(docs, digest, term_lists, "left")


def _scan_segments(
    docs: DataFrame, lexicon: Lexicon, rare_terms: DataFrame
) -> DataFrame:
    """Add a `scan` column with each text's token count and segments, using log-odds fitted without its `fold`."""
    ship_package(docs.sparkSession)
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(lexicon)

    @arrow_udf(_SCAN_SCHEMA)
    def scan(texts: pa.Array, folds: pa.Array, rare_entries: pa.Array) -> pa.Array:
        scans = [
            broadcast_lexicon.value.including(batch["rare"].flatten()).scan(
                batch["text"], batch["fold"].to_numpy()
            )
            for batch in split_batches_by_bytes(
                [pa.record_batch({"text": texts, "fold": folds, "rare": rare_entries})],
                MAX_BATCH_BYTES,
            )
        ]
        return pa.concat_arrays(scans)

    docs_with_rare_terms = _add_rare_terms(docs, rare_terms, lexicon.alphabet)
    return docs_with_rare_terms.withColumn(
        "scan", scan(_lowercase_text(), "fold", "rare")
    )


def _count_code_points(utf8: np.ndarray) -> int:
    return int(np.count_nonzero(utf8 & 0xC0 != 0x80))


def _fit_tail(clean_scans: DataFrame, min_segment: float) -> TailDistribution:
    """Fit a peaks-over-threshold model from the segment rate and mean excess. Add-one smoothing keeps both finite."""
    excess = aggregate(
        "segments.log_odds",
        lit(0.0),
        lambda acc, log_odds: acc + log_odds - min_segment,
    )
    totals = clean_scans.agg(
        F.sum(size("segments")), F.sum("n_tokens"), F.round(F.sum(excess), 3)
    ).first()
    n_segments, n_tokens, total_excess = ((value or 0) + 1 for value in totals)
    return TailDistribution(
        n_segments / n_tokens, n_segments / total_excess, min_segment
    )


def _fit_logistic(
    evidence: np.ndarray, is_toxic: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit the intercept and slope by Newton's method. A weak L2 penalty keeps them finite for separable classes."""
    l2_penalty = 0.05
    features = np.column_stack([np.ones_like(evidence), evidence])
    weights = np.zeros(2)
    for _ in range(100):
        probs = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (counts * (probs - is_toxic)) + l2_penalty * weights
        step = np.linalg.solve(
            (features.T * counts * probs * (1 - probs)) @ features
            + l2_penalty * np.eye(2),
            gradient,
        )
        weights -= step / max(1.0, np.abs(step).max())
    return float(weights[0]), max(float(weights[1]), 0.0)
