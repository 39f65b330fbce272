import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, expr, lit, md5, unhex

from rayfold.llm import exact_dedup, queries, queries_sql
from tests.helpers import assert_same_rows, max_partition_fraction, get_physical_plan
from tests.llm.corpora import (
    sort_null_safe,
    make_edge_case_documents,
    records,
    run_sql,
    table,
    with_conflicting_columns,
)

DUPLICATE_DOCS = [
    (5, "a b"),
    (3, "ab"),
    (4, " a\tb"),
    (2, "a\r\nb"),
    (None, "a  b"),
    (1, "A b"),
    (6, "a\u00a0b"),
    (7, "😀 😀"),
]


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub("[ \t-\r]", "", text or "")].append((doc_id, text))
    for normalized_text, members in groups.items():
        canonical = min(
            members, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0)
        )
        for member in members:
            yield member[0], canonical[0], len(
                members
            ), member == canonical, hashlib.sha256(normalized_text.encode()).digest()


def verdicts(docs, **options):
    result_df = exact_dedup.find_exact_duplicates(docs, **options)
    return records(result_df, "doc_id", "keep_id", "group_size", "kept", "digest")


def test_query_matches_reference_sql(spark, study_dir):
    assert_same_rows(
        queries.exact_duplicates(spark, study_dir),
        run_sql(queries_sql.EXACT_DUPLICATES, study_dir),
    )


def test_edge_cases_match_reference(spark, any_size):
    rows = DUPLICATE_DOCS + make_edge_case_documents()
    docs = with_conflicting_columns(table(spark, "documents", rows))
    assert verdicts(docs, fan_in=2) == sort_null_safe(reference_exact_dedup(rows))


def test_colliding_digests_do_not_merge_different_texts(spark):
    actual = verdicts(
        table(spark, "documents", DUPLICATE_DOCS), digest=lambda text: lit(b"same")
    )
    assert [row[:4] for row in actual] == [
        row[:4] for row in sort_null_safe(reference_exact_dedup(DUPLICATE_DOCS))
    ]


def test_raises_when_different_texts_collide_on_both_hashes(spark, monkeypatch):
    docs = table(spark, "documents", [(1, "one"), (2, "two")])
    monkeypatch.setattr(exact_dedup.F, "xxhash64", lambda *columns: lit(0))
    with pytest.raises(ValueError, match="different texts share"):
        exact_dedup.find_exact_duplicates(docs, digest=lambda text: lit(b"same"))


def test_drop_duplicates_keeps_one_unmodified_row_per_group(spark, any_size):
    rows = DUPLICATE_DOCS + make_edge_case_documents()
    docs = with_conflicting_columns(table(spark, "documents", rows))
    deduped_df = exact_dedup.drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert set(records(deduped_df)) <= set(records(docs))
    assert records(deduped_df, "doc_id") == sort_null_safe(
        row[:1] for row in set(reference_exact_dedup(rows)) if row[3]
    )


def test_each_merge_round_uses_one_balanced_shuffle_and_sort_merge(spark, cluster_like):
    digest = unhex(md5(expr("string(IF(id % 3 = 0, 0, id))")))
    entries = spark.range(30_000).select(col("id").alias("key"), digest.alias("digest"))
    merged_df = exact_dedup.merge_digest_runs(
        entries.withColumns({"witness": lit(0), "n_chars": lit(1)}), 16, 4
    )
    plan_tree = get_physical_plan(merged_df).partition("\n\n")[0]
    assert (
        plan_tree.count("Exchange") == 3
        and "HashAggregate" not in plan_tree
        and "Python" not in plan_tree
    )
    assert max_partition_fraction(merged_df) < 1.2 / 16
    assert merged_df.filter("group_size > 1").select(
        "best.key", "group_size"
    ).collect() == [(0, 10_000)]


def test_empty_input(spark):
    assert exact_dedup.drop_exact_duplicates(table(spark, "documents", [])).isEmpty()
