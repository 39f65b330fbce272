import math
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql.functions import avg, col, shiftright

from rayfold.llm import kneser_ney, quality, queries
from rayfold.llm.byte_grams import count_ngrams
from rayfold.llm.tables import read_table
from rayfold.runtime import create_local_df
from tests.helpers import assert_close
from tests.llm.corpora import (
    sort_null_safe,
    make_edge_case_documents,
    generate_text,
    records,
    read_table_rows,
    table,
    with_conflicting_columns,
)


def extract_byte_ngrams(text, order):
    data = b"\xfe" * (order - 1) + (text or "").encode() + b"\xff"
    return [data[start : start + order] for start in range(len(data) - order + 1)]


def reference_ngram_model(texts, order):
    """Return a function giving the modified Kneser-Ney probability of an n-gram's last byte given its context."""
    counts = {
        order: Counter(
            gram for text in texts for gram in extract_byte_ngrams(text, order)
        )
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(gram[1:] for gram in counts[length + 1])
    discounts = {}
    counts_by_context = defaultdict(list)
    for length, gram_counts in counts.items():
        n = Counter(gram_counts.values())
        discounts[length] = [0, 0.5, 1.0, 1.5]
        if all(n[count] for count in (1, 2, 3, 4)):
            estimates = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            discounts[length] = (
                [0, *estimates] if min(estimates) > 0 else discounts[length]
            )
        for gram, count in gram_counts.items():
            counts_by_context[gram[:-1]].append(count)

    @cache
    def probability(gram):
        lower_order_prob = probability(gram[1:]) if len(gram) > 1 else 1 / 256
        context_counts = counts_by_context[gram[:-1]]
        discount = discounts[len(gram)]
        count = counts[len(gram)][gram]
        backoff_mass = sum(discount[min(c, 3)] for c in context_counts)
        return (
            (count - discount[min(count, 3)] + backoff_mass * lower_order_prob)
            / sum(context_counts)
            if context_counts
            else lower_order_prob
        )

    return probability


def reference_quality_scores(rows, trusted_ids, order):
    rows = [(doc_id, text, lang or "und") for doc_id, text, lang, *_ in rows]
    for lang in {row[2] for row in rows}:
        lang_rows = [row for row in rows if row[2] == lang]
        probability = reference_ngram_model(
            [text for doc_id, text, _ in lang_rows if doc_id in trusted_ids], order
        )
        for doc_id, text, _ in lang_rows:
            bits = [
                -math.log2(probability(gram))
                for gram in extract_byte_ngrams(text, order)
            ]
            yield doc_id, lang, doc_id in trusted_ids, len(bits), 2 ** (
                sum(bits) / len(bits)
            )


@pytest.mark.parametrize(("order", "max_hot_grams"), [(5, 300), (2, 0)])
def test_perplexity_matches_reference(spark, tiny_dir, request, order, max_hot_grams):
    if not max_hot_grams:
        request.getfixturevalue("nothing_is_small")
    rows = [
        *read_table_rows(tiny_dir, "documents")[:30],
        *make_edge_case_documents(),
        (950, generate_text(950, 9), "untrusted"),
    ]
    trusted_ids = [*range(0, 30, 2), 0, 906, 920, 922, 12_345]
    trusted = table(spark, "labels", [(doc_id,) for doc_id in [*trusted_ids, None]])
    docs = with_conflicting_columns(table(spark, "documents", rows))
    results = records(quality.score_perplexity(docs, trusted, order, max_hot_grams))
    for actual, expected in zip(
        results,
        sort_null_safe(reference_quality_scores(rows, trusted_ids, order)),
        strict=True,
    ):
        assert actual[:4] == expected[:4] and actual[4] == pytest.approx(
            expected[4], rel=1e-6
        )
    assert [row[4] for row in results if row[0] == 950] == [256]


def test_probabilities_sum_to_one_per_context(spark, tiny_dir):
    model = kneser_ney.estimate_model(
        count_ngrams(read_table(spark, tiny_dir, "documents"), 3, ["lang"]), 3
    )
    contexts = (b"th", b" a", b"?e", b"\0\0", b"\xfe\xfe")
    grams = [
        ("en", int.from_bytes(b"\1" + context + bytes([last_byte])))
        for context in contexts
        for last_byte in range(256)
    ]
    probabilities = kneser_ney.compute_ngram_probabilities(
        create_local_df(spark, grams, "lang string, gram bigint"), model, 3
    )
    assert_close(
        [
            row[1]
            for row in probabilities.groupBy(shiftright("gram", 8))
            .sum("probability")
            .collect()
        ],
        [1.0] * 5,
    )


def test_threshold_is_per_language_and_includes_ties(spark):
    rows = [("aa", float(value)) for value in range(1, 11)] + [
        ("bb", float(value)) for value in (50, 70, 70, 70, 90)
    ]
    result = quality.threshold_by_language(
        create_local_df(spark, rows, "lang string, perplexity double"), 0.5
    )
    assert records(result.filter("kept"), "lang", "perplexity") == sort_null_safe(
        rows[:5] + rows[10:14]
    )


def test_query_rejects_low_quality_and_keeps_clean_documents(spark, study_dir):
    result = queries.document_quality(spark, study_dir).join(
        read_table(spark, study_dir, "labels"), "doc_id", "left"
    )
    retention_rate = dict(
        result.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert result.count() == 1000
    assert (
        retention_rate[1] > 0.99
        and retention_rate[None] > 0.85
        and retention_rate[0] < 0.4
    )


def test_empty_input(spark):
    scores = quality.score_perplexity(
        table(spark, "documents", []), table(spark, "labels", []), order=2
    )
    assert quality.threshold_by_language(scores).isEmpty()
