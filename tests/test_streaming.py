"""Tests that streaming results match batch results regardless of micro-batching, arrival order, restarts and replays."""

import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rayfold.operators.inference import BlockNetwork, batch_inference
from rayfold.queries import manifests_sql, metrics_sql, streams
from rayfold.sources.tables import read_table, stream_table
from rayfold.streaming import images, manifests, metrics, sinks
from tests.brute_force import load_rgb_images, rows_of, compute_channel_stats
from tests.helpers import assert_close, assert_same_rows, run_sql


@pytest.fixture
def feed(spark, awkward_dir, tmp_path):
    """Return a runner that streams a table to a job as four files of shuffled rows, restarting after the second."""

    def run(table_name, start_job, before_restart=lambda run_query: None):
        arrow_table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
        shuffled_indices = random.Random(1).sample(
            range(len(arrow_table)), len(arrow_table)
        )
        input_dir = tmp_path / f"{table_name}.parquet"
        input_dir.mkdir()

        def run_query():
            source = stream_table(spark, str(tmp_path), table_name, files_per_trigger=1)
            start_job(source, f"{tmp_path}/out").awaitTermination()

        for i in range(4):
            pq.write_table(
                arrow_table.take(shuffled_indices[i::4]), input_dir / f"{i}.parquet"
            )
            if i == 1:
                run_query()
        before_restart(run_query)
        run_query()
        return f"{tmp_path}/out"

    return run


@pytest.fixture(params=["before publishing", "after publishing"])
def crash(request, monkeypatch):
    """Return a hook that fails one query run in its first micro-batch, which Spark replays on restart."""

    def failing_upsert(*args, original_upsert=sinks.SummaryTable.upsert):
        if request.param == "after publishing":
            original_upsert(*args)
        raise InterruptedError("made-up crash")

    def run_with_failure(run_query):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(sinks.SummaryTable, "upsert", failing_upsert)
            run_query()

    return run_with_failure


def test_prepared_lines_are_appended_exactly_once(spark, awkward_dir, feed):
    output_dir = feed("manifest_lines", manifests.prepare_splits)
    prepared = manifests.read_prepared(spark, output_dir)
    rejected = manifests.read_quarantine(spark, output_dir)
    assert_same_rows(prepared, run_sql(manifests_sql.PREPARED_LINES, awkward_dir))
    assert prepared.count() + rejected.count() == len(
        run_sql(manifests_sql.READ_MANIFEST, awkward_dir)
    )
    assert {row.reason for row in rejected.collect()} == {
        "blank",
        "field_count",
        "bad_value",
        "no_patient",
    }
    partition_dirs = {path.name for path in Path(output_dir).glob("rows/split=*")}
    assert partition_dirs == {"split=train", "split=valid", "split=quarantine"}


def test_images_are_scored_exactly_once(spark, awkward_dir, feed):
    model = BlockNetwork.from_table(
        read_table(spark, awkward_dir, "frozen_network")
    ).scores
    expected = batch_inference(read_table(spark, awkward_dir, "image_files"), model)
    assert (
        expected.filter(
            "status = 'unreadable' AND scores IS NULL AND predictions IS NULL"
        ).count()
        > 0
    )
    output_dir = feed(
        "image_files",
        lambda files, output_dir: images.score_images(files, model, output_dir),
    )
    assert_same_rows(images.read_scores(spark, output_dir), expected)
    assert_same_rows(streams.stream_score_images(spark, awkward_dir), expected)


def test_folder_statistics(spark, data_dir):
    rgb_images = load_rgb_images(data_dir)
    paths_by_folder = {}
    for row in rows_of(data_dir, "image_files"):
        paths_by_folder.setdefault([*row["image_path"].split("/"), None][1], []).append(
            row["image_path"]
        )
    for row in streams.stream_image_statistics(spark, data_dir).collect():
        paths = paths_by_folder.pop(row.folder)
        readable = [rgb_images[path] for path in paths if path in rgb_images]
        assert_close(
            row[1:],
            (
                len(readable),
                len(paths) - len(readable),
                *compute_channel_stats(readable),
            ),
        )
    assert not paths_by_folder


def test_folder_statistics_recover_from_crash(spark, awkward_dir, feed, crash):
    output_dir = feed("image_files", images.track_statistics, crash)
    assert_same_rows(
        images.read_statistics(spark, output_dir),
        streams.stream_image_statistics(spark, awkward_dir),
    )


def test_pass_metrics_match_batch_after_late_data_and_crash(
    spark, awkward_dir, feed, crash
):
    output_dir = feed("pass_outputs", metrics.track_passes, crash)
    assert_same_rows(
        metrics.read_pass_metrics(spark, output_dir),
        run_sql(metrics_sql.EVALUATE_PASSES, awkward_dir),
    )


def test_curves_match_batch_after_late_data_and_crash(spark, awkward_dir, feed, crash):
    output_dir = feed("batch_log", metrics.track_curves, crash)
    assert_same_rows(
        metrics.read_curves(spark, output_dir),
        run_sql(metrics_sql.MONITORED_CURVES, awkward_dir),
    )


def test_confusion_counts_match_batch_after_rescoring_and_crash(
    spark, awkward_dir, feed, crash
):
    manifest = read_table(spark, awkward_dir, "test_manifest")
    output_dir = feed(
        "test_scores",
        lambda scores, output_dir: metrics.track_confusion(
            scores, manifest, output_dir
        ),
        crash,
    )
    assert_same_rows(
        metrics.read_confusion(spark, output_dir),
        run_sql(metrics_sql.CONFUSION_COUNTS, awkward_dir),
    )


def test_micro_batch_receives_history_only_for_updated_keys(spark, tmp_path):
    keys_per_file = [random.Random(seed).sample(range(300), 10) for seed in range(12)]
    (tmp_path / "in").mkdir()
    for i, keys in enumerate(keys_per_file):
        pq.write_table(
            pa.table({"key": keys * 2, "file_no": [i] * 20}),
            tmp_path / f"in/{i}.parquet",
        )
    counts = sinks.SummaryTable(
        spark, f"{tmp_path}/counts", "key bigint, count bigint", ["key"]
    )
    seen = set()

    def process_batch(key_history, batch_id):
        rows = key_history.collect()
        new_rows = {row[:2] for row in rows if row.is_new}
        previous_rows = {
            (key, file_no) for key, file_no in seen if key in dict(new_rows)
        }
        assert len(new_rows) == 10 and sorted(row[:2] for row in rows) == sorted(
            new_rows | previous_rows
        )
        seen.update(new_rows)
        counts.upsert(key_history.groupBy("key").count(), batch_id)
        assert (
            list(counts._versions.folders) == [batch_id]
            and len(counts.read().inputFiles()) <= 8
        )

    source = (
        spark.readStream.schema("key long, file_no long")
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{tmp_path}/in")
    )
    sinks.start(
        sinks.foreach_updated_keys(source, ["key"], process_batch), str(tmp_path)
    ).awaitTermination()
    assert dict(counts.read().collect()) == Counter(
        key for keys in keys_per_file for key in keys
    )


@pytest.mark.parametrize(
    "query", [streams.stream_image_statistics, streams.stream_score_images]
)
def test_image_streams_handle_empty_input(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
