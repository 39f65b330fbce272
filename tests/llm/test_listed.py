import pytest
from pyspark.sql.functions import col, expr

from rayfold.llm import frames, listed
from rayfold.llm.documents import document_key, filter_kept_rows
from rayfold.llm.frames import materialize
from rayfold.runtime import create_local_df
from tests.llm.corpora import (
    make_edge_case_documents,
    records,
    table,
    with_conflicting_columns,
)


def count_shuffled_text_rows(df):
    """Execute `df` and count the shuffled rows that carry the full `text`, either as a column or in a `row` struct."""
    df.collect()
    n_rows = 0
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        nodes += [node.plan()] if "QueryStage" in node.nodeName() else []
        nodes += map(node.children().apply, range(node.children().size()))
        if (
            node.nodeName() == "Exchange"
            and "text:string" in node.schema().catalogString()
        ):
            n_rows += node.metrics().apply("shuffleRecordsWritten").value()
    return n_rows


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a synthetic corpus in which a third of the rows have a null `doc_id`."""
    docs = spark.range(20_000).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS doc_id", "md5(string(id)) AS text"
    )
    return materialize(docs, "documents")


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_matches_standard_join_with_saturated_bloom_filter(
    spark, any_size, monkeypatch, how
):
    monkeypatch.setattr(listed, "FILTER_WORDS", 1)
    docs = with_conflicting_columns(
        table(spark, "documents", make_edge_case_documents())
    )
    ids = [None, 900, 903, 920, 922, *range(40)]
    lookup_df = create_local_df(
        spark,
        [(doc_id, f"on {doc_id}") for doc_id in ids],
        "doc_id bigint, note string",
    )
    joined_df = listed.join_on_key(docs, col("doc_id"), lookup_df, how)
    expected_df = docs.join(lookup_df, "doc_id", how)
    assert joined_df.columns == expected_df.columns and records(joined_df) == records(
        expected_df
    )


@pytest.mark.parametrize(
    ("how", "n_rows"), [("inner", 200), ("left", 20_000), ("left_anti", 19_800)]
)
def test_large_lookup_shuffles_only_matching_texts(
    spark, nothing_is_small, corpus, how, n_rows
):
    joined_df = listed.join_on_key(corpus, col("doc_id"), spark.range(300), how)
    assert 200 <= count_shuffled_text_rows(joined_df) <= 202
    assert joined_df.count() == n_rows


def test_filter_shuffles_only_dropped_and_duplicate_texts(
    spark, nothing_is_small, corpus
):
    docs = corpus.union(corpus.filter("doc_id = 1000"))
    keep_flags_df = docs.select(
        document_key().alias("key"), expr("nvl(doc_id > 150, true) AS kept")
    )
    filtered_df = filter_kept_rows(
        docs, document_key(), materialize(keep_flags_df, "verdicts")
    )
    assert 100 <= count_shuffled_text_rows(filtered_df) <= 106
    assert filtered_df.count() == 19_900


def test_broadcast_size_estimate_includes_array_elements(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 1000)
    assert frames.is_broadcastable(spark.sql("SELECT sequence(1, 10) AS numbers"))
    assert not frames.is_broadcastable(spark.sql("SELECT sequence(1, 1000) AS numbers"))


def test_handles_empty_lookup_and_rejects_unsupported_join_type(
    spark, nothing_is_small, corpus
):
    assert (
        listed.join_on_key(corpus, col("doc_id"), spark.range(0), "left_anti").count()
        == 20_000
    )
    with pytest.raises(ValueError, match="not supported"):
        listed.join_on_key(corpus, col("doc_id"), spark.range(1), "full")
