import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import when

from rayfold.llm import byte_grams, language, queries
from rayfold.llm.documents import is_held_out
from rayfold.llm.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    generate_text,
    records,
    table,
    with_conflicting_columns,
)

SYLLABLES = {"aa": "ta ne ri mo sul", "bb": "grü zwö ach pfe ta"}
TRAINING_DOCS = [
    (seed, generate_text(seed, 60, SYLLABLES[lang]), lang)
    for seed, lang in enumerate(["aa", "bb"] * 4)
]


def encode_padded(text, order):
    return (
        bytes([byte_grams.PADDING] * order)
        + text.encode()
        + bytes([byte_grams.END_OF_TEXT])
    )


def reference_code_length(training_texts, text, order):
    counts_by_context = defaultdict(Counter)
    for data in (
        encode_padded(training_text, order) for training_text in training_texts
    ):
        for pos in range(order, len(data)):
            for context_len in range(order + 1):
                counts_by_context[data[pos - context_len : pos]][data[pos]] += 1
    bits, data = 0.0, encode_padded(text, order)
    for pos in range(order, len(data)):
        excluded = set()
        for context_len in range(order, -1, -1):
            counts = {
                byte: n
                for byte, n in counts_by_context[data[pos - context_len : pos]].items()
                if byte not in excluded
            }
            if counts:
                bits -= math.log2(
                    counts.get(data[pos], len(counts))
                    / (sum(counts.values()) + len(counts))
                )
            if data[pos] in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(50, None, "cc"), (51, "", "cc"), (52, "no language", None)]
    return language.train_language_model(
        with_conflicting_columns(
            table(spark, "documents", TRAINING_DOCS + invalid_rows)
        )
    )


@given(
    st.lists(st.text(max_size=12), min_size=1, max_size=6),
    st.integers(1, 7),
    st.integers(1, 9),
)
def test_windows_contain_each_ngram_exactly_once(texts, ngram_size, window_size):
    ngrams_by_text = [[] for _ in texts]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(byte_grams, "WINDOW_GRAMS", window_size)
        for window in byte_grams.iter_ngram_windows(pa.array(texts), ngram_size):
            for text_ngrams, window_ngrams in zip(
                ngrams_by_text[window.rows],
                np.split(window.grams, window.starts[1:]),
                strict=True,
            ):
                text_ngrams += window_ngrams.tolist()
    for text_ngrams, data in zip(
        ngrams_by_text, (encode_padded(text, ngram_size - 1) for text in texts)
    ):
        assert text_ngrams == [
            int.from_bytes(b"\1" + data[start : start + ngram_size])
            for start in range(len(data) - ngram_size + 1)
        ]


def test_code_lengths_match_reference(model):
    texts = [
        generate_text(99, 40, SYLLABLES["aa"]),
        generate_text(98, 40, SYLLABLES["bb"]),
        *EDGE_CASE_TEXTS[1:-1],
    ]
    expected = [
        [
            reference_code_length(
                [row[1] for row in TRAINING_DOCS if row[2] == lang], text, 3
            )
            for lang in SYLLABLES
        ]
        for text in texts
    ]
    assert model.code_lengths(pa.array(texts)) == pytest.approx(
        np.array(expected), abs=1e-4
    )


def test_pruned_trees_respect_max_entries_and_probabilities_sum_to_one(spark, model):
    pruned_model = language.train_language_model(
        table(spark, "documents", TRAINING_DOCS), max_entries=150
    )
    assert (
        sum(len(tree.grams) for tree in pruned_model.trees.values())
        <= 150
        < len(model.trees["aa"].grams)
    )
    for tree in (*model.trees.values(), *pruned_model.trees.values()):
        for context in (b"tan", b" su", b"zzt", b"???"):
            ngrams = int.from_bytes(b"\1" + context + b"\0") + np.arange(256)
            assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


@pytest.mark.parametrize("max_entries", [0, 150])
def test_predictions_are_unchanged_when_contexts_exceed_max_entries(
    spark, model, request, max_entries
):
    if not max_entries:
        request.getfixturevalue("nothing_is_small")
    pruned_model = language.train_language_model(
        table(spark, "documents", TRAINING_DOCS), max_entries=max_entries
    )
    multi_window_doc = (60, "tane grü " * (byte_grams.WINDOW_GRAMS // 9))
    docs = with_conflicting_columns(
        table(
            spark,
            "documents",
            [*TRAINING_DOCS, multi_window_doc, *make_edge_case_documents()],
        )
    )
    for operator in (language.identify_languages, language.drop_unidentified):
        assert records(operator(docs, pruned_model)) == records(operator(docs, model))
    assert language.identify_languages(
        table(spark, "documents", []), pruned_model
    ).isEmpty()


def test_classifies_and_filters_edge_case_documents(spark, model):
    docs = with_conflicting_columns(
        table(spark, "documents", make_edge_case_documents())
    )
    predictions = language.identify_languages(docs, model).collect()
    assert len(predictions) == len(make_edge_case_documents())
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == {
        900,
        901,
        902,
        905,
        None,
    }
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 <= row.score <= 1
        for row in predictions
    )

    identified_df = language.drop_unidentified(docs, model)
    assert identified_df.columns == docs.columns and set(records(identified_df)) < set(
        records(docs)
    )
    assert identified_df.count() == sum(row.score >= 0.65 for row in predictions)


def test_language_ties_break_alphabetically(spark):
    docs = table(spark, "documents", [(1, "same text", "zz"), (2, "same text", "aa")])
    predictions = language.identify_languages(docs, language.train_language_model(docs))
    assert records(predictions, "lang_pred", "score") == [("aa", 0.5)] * 2


def test_empty_training_set(spark):
    empty_df = table(spark, "documents", [])
    empty_model = language.train_language_model(empty_df)
    assert language.identify_languages(empty_df, empty_model).isEmpty()
    predictions = language.identify_languages(
        table(spark, "documents", [(1, "text")]), empty_model
    )
    assert records(predictions) == [(1, "und", 0, None)]


def test_held_out_accuracy(spark, study_dir):
    predictions = queries.document_languages(spark, study_dir).join(
        read_table(spark, study_dir, "documents"), "doc_id"
    )
    assert predictions.count() == 1000
    assert (
        predictions.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.97
    )


def test_held_out_documents_are_excluded_from_training(spark):
    docs = table(spark, "documents", [(doc_id, "some text") for doc_id in range(20)])
    labelled_df = docs.withColumn(
        "lang", when(is_held_out(*queries.LANGUAGE_FOLD), "secret").otherwise("open")
    )
    assert labelled_df.filter("lang = 'secret'").count() and list(
        queries.fit_language_model(labelled_df).trees
    ) == ["open"]
