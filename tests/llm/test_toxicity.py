import random
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array_min, col

from rayfold.llm import queries, toxicity
from rayfold.llm.segments import find_high_scoring_segments, find_maximal_segments
from rayfold.llm.tables import read_table
from rayfold.llm.words import Alphabet
from tests.helpers import get_physical_plan
from tests.llm.corpora import (
    make_edge_case_documents,
    generate_text,
    records,
    table,
    with_conflicting_columns,
)

# Made-up words that stand in for insults.
TOXIC_WORDS = ["grobnik", "zlurf", "quäxl"]


def reference_maximal_segments(scores, offset=0):
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    spans = [(start, stop) for stop in range(len(scores) + 1) for start in range(stop)]
    start, stop = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=(0, 0),
    )
    if sum(scores[start:stop]) <= 0:
        return []
    best = (offset + start, offset + stop, sum(scores[start:stop]))
    return [
        *reference_maximal_segments(scores[:start], offset),
        best,
        *reference_maximal_segments(scores[stop:], offset + stop),
    ]


def generate_toxic_text(seed):
    rng = random.Random(seed)
    words = generate_text(seed, 80).split()
    for _ in range(3):
        words.insert(rng.randrange(80), rng.choice(TOXIC_WORDS))
    return " ".join(words)


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (seed, generate_toxic_text(seed) if seed % 5 == 0 else generate_text(seed, 80))
        for seed in range(500)
    ]
    near_duplicates = [
        (1000 + 5 * i, f"{generate_toxic_text(0)} harmless {i}") for i in range(200)
    ]
    labels = [
        (doc_id, None, int(doc_id % 5 == 0)) for doc_id, _ in rows + near_duplicates
    ]
    edge_case_labels = [
        (None, 1, 1),
        (0, 1, 0),
        (900, 1, 0),
        (901, 1, 1),
        (903, 1, None),
        (904, 1, 7),
        (77_777, 1, 1),
    ]
    docs = with_conflicting_columns(
        table(spark, "documents", rows + near_duplicates + make_edge_case_documents())
    )
    return docs, table(spark, "labels", labels + edge_case_labels)


@pytest.fixture(scope="module")
def model(examples):
    return toxicity.train_toxicity_model(*examples)


@given(
    st.lists(st.lists(st.integers(-4, 4), max_size=14), min_size=1, max_size=3),
    st.integers(1, 6),
)
def test_scan_finds_all_maximal_segments(sequences, min_score):
    offsets = np.cumsum([0, *map(len, sequences)])
    expected = [
        (row, segment)
        for row, scores in enumerate(sequences)
        for segment in reference_maximal_segments(scores, offsets[row])
        if segment[2] >= min_score
    ]
    assert (
        list(
            find_high_scoring_segments(
                np.array(sum(sequences, []), int), offsets, min_score
            )
        )
        == expected
    )


def test_scan_runs_in_linear_time_when_prefix_sums_trend_down():
    assert len(find_maximal_segments(np.tile([1, -2], 100_000))) == 100_000


def test_tokenization_matches_spark_for_all_code_points(spark):
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    rows = [
        (start, "a".join(characters[start : start + 5000]))
        for start in range(0, len(characters), 5000)
    ]
    tokenized = (
        table(spark, "documents", rows)
        .select(toxicity._lowercase_text(), toxicity._split_words())
        .toArrow()
    )
    lowercased, words = (column.combine_chunks() for column in tokenized.columns)
    tokens = Alphabet.of(spark).split(lowercased)
    assert (
        tokens.words == words.flatten()
        and pa.array(tokens.before_text, pa.int32()) == words.offsets
    )


@pytest.fixture
def odd_texts(spark):
    # Synthetic edge cases: texts near the shingle length, Greek final sigmas, and invalid UTF-8.
    rows = [(length, generate_text(length, length)) for length in range(8)] + [
        (8, "ΟΔΟΣ ΟΔΟΣ.Σ οδοσήμανση a-b a_b"),
        (0, ""),
    ]
    invalid_utf8 = spark.sql(
        "SELECT 9L AS doc_id, string(X'6162FF63EDA08064C3') AS text"
    )
    return (
        table(spark, "documents", rows + make_edge_case_documents())
        .select("doc_id", "text")
        .union(invalid_utf8)
    )


@pytest.mark.parametrize("n_groups", [2, 1000])
def test_extract_terms_counts_document_frequency(spark, odd_texts, n_groups):
    texts = odd_texts.withColumn("group_no", col("doc_id") % n_groups)
    expected = Counter(
        (group_no, term)
        for group_no, words in texts.select(
            "group_no", toxicity._split_words()
        ).collect()
        for term in {*words, *(f"{word[: toxicity.STEM_LENGTH]}-" for word in words)}
    )
    counts = (
        toxicity._extract_terms(texts, Alphabet.of(spark), "group_no")
        .groupBy("group_no", "term")
        .sum("n_texts")
    )
    assert {
        (group_no, term): n_texts for group_no, term, n_texts in counts.collect()
    } == expected


def test_minhash_avoids_higher_order_functions(odd_texts):
    texts = odd_texts.withColumn("words", toxicity._split_words())
    minhashes = toxicity._compute_minhash(texts, "doc_id", "text")
    assert "lambdafunction" not in get_physical_plan(minhashes)
    assert records(minhashes) == records(
        texts.groupBy("doc_id", "text", array_min(toxicity._shingle_hashes())).count()
    )


def test_duplicate_detection_avoids_regexp_replace_and_arrays_zip(spark, odd_texts):
    texts = odd_texts.union(odd_texts).withColumn("key", toxicity.document_key())
    words = toxicity._tokenize_texts(texts, Alphabet.of(spark), "key")
    regex_words = toxicity._split_words().alias("words")
    assert records(words) == records(texts.select("key", regex_words))
    minhashes = toxicity._compute_minhash(words, "key")
    assert "regexp_replace" not in get_physical_plan(
        minhashes
    ) and "arrays_zip" not in get_physical_plan(minhashes)
    expected = (
        texts.select("key", regex_words)
        .groupBy("key", array_min(toxicity._shingle_hashes()))
        .count()
    )
    assert records(minhashes) == records(expected)


def test_scoring_avoids_regexp_replace(spark, tiny_dir, model):
    assert "regexp_replace" not in get_physical_plan(
        toxicity.score_toxicity(read_table(spark, tiny_dir, "documents"), model)
    )


def test_near_duplicates_do_not_add_benign_words_to_lexicon(model):
    assert {
        term for term in model.lexicon.terms.to_pylist() if not term.endswith("-")
    } == set(TOXIC_WORDS)


def test_training_keeps_documents_that_only_share_a_passage(spark):
    passage = generate_text(7000, 60)
    toxic = [
        (seed, f"{passage} {TOXIC_WORDS[0]} {generate_text(seed, 11)}")
        for seed in range(6)
    ]
    clean = [(seed, generate_text(seed, 72)) for seed in range(100, 600)]
    labels = table(
        spark,
        "labels",
        [(doc_id, None, int(doc_id < 100)) for doc_id, _ in toxic + clean],
    )
    shuffled = [
        (seed, " ".join(random.Random(seed).sample(text.split(), 72)))
        for seed, text in toxic
    ]
    lexicons = [
        toxicity.train_toxicity_model(
            table(spark, "documents", rows + clean), labels
        ).lexicon
        for rows in (toxic, shuffled)
    ]
    original_log_odds, shuffled_log_odds = (
        dict(zip(lexicon.terms.to_pylist(), lexicon.log_odds[:, -1]))
        for lexicon in lexicons
    )
    assert (
        original_log_odds.get(TOXIC_WORDS[0]) == shuffled_log_odds[TOXIC_WORDS[0]] > 0
    )


def test_removes_only_verified_duplicates(spark, any_size):
    words = [f"word{i}" for i in range(104)]
    full_text, at_threshold, below_threshold = (
        " ".join(words[:length]) for length in (104, 84, 83)
    )
    expected = [
        (1, full_text),
        (2, below_threshold),
        (5, full_text),
        (6, "one text"),
        (6, "another text"),
        (7, None),
    ]
    duplicates = [
        (1, full_text),
        (3, at_threshold),
        (4, full_text.upper()),
        (8, " ".join(words[:82])),
    ]
    labels = table(spark, "labels", [(doc_id,) for doc_id in range(9)]).selectExpr(
        "doc_id", "doc_id = 5 AS toxic"
    )
    examples = toxicity._deduplicate_examples(
        table(spark, "documents", expected + duplicates).select("doc_id", "text"),
        labels,
    )
    assert records(examples, "doc_id", "text") == sorted(expected, key=repr)


@pytest.mark.parametrize("max_terms", [0, 4])
def test_lexicon_size_limit_does_not_change_scores(examples, model, request, max_terms):
    if not max_terms:
        request.getfixturevalue("nothing_is_small")
    docs, labels = examples
    capped_model = toxicity.train_toxicity_model(
        docs, labels, toxicity.ScoringConfig(max_terms=max_terms)
    )
    assert len(capped_model.lexicon.terms) <= max_terms < len(model.lexicon.terms)
    assert records(toxicity.score_toxicity(docs, capped_model)) == records(
        toxicity.score_toxicity(docs, model)
    )


def test_finds_all_passages_and_offsets_in_long_document(spark, model):
    first = "GROBNIK, İ zlurf"
    second = "quäxls grobnik"
    text = f"😀 İ {generate_text(1, 5000)} {first}! {generate_text(2, 5000)} {second}"
    scores = toxicity.score_toxicity(
        table(spark, "documents", [(1, text), (2, generate_text(3, 10_000))]), model
    )
    assert records(toxicity.explode_passages(scores), "doc_id", "passage", "start") == [
        (1, first, text.index(first)),
        (1, second, text.index(second)),
    ]
    (_, toxic_score), (_, clean_score) = records(scores, "doc_id", "score")
    assert toxic_score > 0.9 and clean_score < 0.1


def test_edge_case_documents_get_minimum_score(spark, model):
    scores = toxicity.score_toxicity(
        with_conflicting_columns(table(spark, "documents", make_edge_case_documents())),
        model,
    ).collect()
    assert len(scores) == len(make_edge_case_documents()) and not any(
        row.passages for row in scores
    )
    assert len({row.score for row in scores}) == 1 and 0 < scores[0].score < 0.1


@pytest.mark.parametrize("labels", [[], [(1, 1, 0)]])
def test_empty_or_single_class_labels(spark, nothing_is_small, labels):
    docs = table(spark, "documents", [(1, "some text"), (2, None)])
    constant_model = toxicity.train_toxicity_model(docs, table(spark, "labels", labels))
    assert [
        row.score <= 0.5
        for row in toxicity.score_toxicity(docs, constant_model).collect()
    ] == [True, True]
    assert toxicity.score_toxicity(
        table(spark, "documents", []), constant_model
    ).isEmpty()


def test_held_out_precision_and_recall(spark, study_dir):
    scores = queries.document_toxicity(spark, study_dir).join(
        read_table(spark, study_dir, "labels"), "doc_id", "left"
    )
    rows = scores.collect()
    eval_rows = [row for row in rows if row.held_out and row.toxic is not None]
    true_positives = sum(row.predicted and row.toxic for row in eval_rows)
    assert len(rows) == 1000
    assert true_positives >= 0.9 * sum(
        row.predicted for row in eval_rows
    ) and true_positives >= 0.7 * sum(row.toxic for row in eval_rows)
