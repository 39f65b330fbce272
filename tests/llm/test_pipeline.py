import pytest

import corpus_pipeline
from rayfold.llm import queries
from rayfold.llm.__main__ import main
from rayfold.llm.frames import materialize
from tests.llm.corpora import (
    make_edge_case_documents,
    generate_text,
    records,
    table,
    with_conflicting_columns,
)


def test_each_stage_drops_expected_documents(spark):
    clean_rows = [
        (doc_id, generate_text(doc_id, 200), "en", "hot" if doc_id % 4 else "rare")
        for doc_id in range(100, 300)
    ]
    long_text = generate_text(1, 5000)
    injected_rows = [
        (1, long_text),
        (2, f"{long_text} tail"),
        (3, generate_text(3, 99)),
        (4, generate_text(3, 99) + "\n"),
        (5, "1 + 1 = 2"),
    ]
    rows = (
        clean_rows
        + [(*row, "en", "hot") for row in injected_rows]
        + make_edge_case_documents()
    )
    stage_dfs = [with_conflicting_columns(table(spark, "documents", rows))]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], ""), name))
    for input_df, output_df in zip(stage_dfs, stage_dfs[1:-1]):
        assert output_df.dtypes == input_df.dtypes and set(records(output_df)) < set(
            records(input_df)
        )

    (
        input_ids,
        identified_ids,
        exact_deduped_ids,
        near_deduped_ids,
        sampled_ids,
        packed_ids,
    ) = ({row.doc_id for row in df.collect()} for df in stage_dfs)
    assert input_ids - identified_ids == {5, 900, 901, 902, 905}
    assert identified_ids - exact_deduped_ids == {3}
    assert exact_deduped_ids - near_deduped_ids == {2}
    assert (
        len(sampled_ids) == pytest.approx(len(near_deduped_ids) / 2, rel=0.3)
        and packed_ids == sampled_ids
    )


@pytest.mark.parametrize(
    ("chosen", "in_effect"), [(None, str(queries.ARROW_BATCH_BYTES)), ("16m", "16m")]
)
def test_arrow_batch_size_uses_default_unless_set_in_session(
    spark, request, chosen, in_effect
):
    spark.conf.unset(queries.ARROW_BATCH_CONFIG_KEY)
    request.addfinalizer(lambda: spark.conf.unset(queries.ARROW_BATCH_CONFIG_KEY))
    if chosen:
        spark.conf.set(queries.ARROW_BATCH_CONFIG_KEY, chosen)
    queries.prepare_for_text_processing(table(spark, "documents", []))
    assert spark.conf.get(queries.ARROW_BATCH_CONFIG_KEY) == in_effect


def test_empty_corpus(spark, tmp_path):
    table(spark, "documents", []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_cli_runs_query(spark, tiny_dir, tmp_path):
    main(["document_languages", tiny_dir, str(tmp_path / "languages")])
    assert spark.read.parquet(str(tmp_path / "languages")).count() == 200
