"""End-to-end CLI tests, from CSV manifests and image directories to each job's output files."""

import os
import subprocess
import sys

import numpy as np
import pytest

import rayfold
from rayfold.cli import main
from rayfold.plans.preparation import read_prepared_table
from rayfold.schema import MANIFEST_HEADER
from rayfold.sources.features import read_features
from rayfold.sources.manifests import read_split
from tests.brute_force import (
    normalize,
    resize,
    load_rgb_images,
    rows_of,
    compute_channel_stats,
)
from tests.datasets import make_pooling_onnx_model
from tests.helpers import assert_close, collect_by_path

pytestmark = pytest.mark.usefixtures("spark")


def _run_cli(*arguments):
    main([str(argument) for argument in arguments])


def _table_paths(data_dir, *names):
    return [f"{data_dir}/{name}.parquet" for name in names]


def _write_manifest(path, patient_ids):
    lines = [
        f"xray/train/patient{patient_id}/view.png,Male,40,Frontal,AP,-1,-1{',' * 12}"
        for patient_id in patient_ids
    ]
    path.write_text("\n".join([",".join(MANIFEST_HEADER), *lines]))
    return path


@pytest.fixture
def tree(tiny_dir, tmp_path):
    """Write the study's readable images to a directory and return its path."""
    for row in rows_of(tiny_dir, "image_files"):
        if row["image_path"] in load_rgb_images(tiny_dir):
            (tmp_path / "tree" / row["image_path"]).parent.mkdir(
                parents=True, exist_ok=True
            )
            (tmp_path / "tree" / row["image_path"]).write_bytes(row["file_bytes"])
    return tmp_path / "tree"


def test_prepare_splits_accepts_policy_weight_and_seed_options(spark, tmp_path):
    options = "--blank 0.33 --uncertain no_finding=0 --uncertain 1 --weight a=1 --weight b=1 --seed 5 --single-file"
    _run_cli(
        "prepare-splits",
        _write_manifest(tmp_path / "train.csv", range(100)),
        tmp_path / "out",
        *options.split(),
    )
    split_a, split_b = (
        read_split(spark, f"{tmp_path}/out", name).collect()
        for name in ("train_a", "train_b")
    )
    assert len(split_a) + len(split_b) == 100 and 30 < len(split_a) < 70
    assert {row[5:8] for row in split_a + split_b} == {(0, 1, 0.33)}


def test_prepare_splits_rejects_swapped_label_columns(tmp_path):
    manifest = _write_manifest(tmp_path / "train.csv", range(3))
    text = manifest.read_text()
    manifest.write_text(
        text.replace("Edema", "?").replace("Fracture", "Edema").replace("?", "Fracture")
    )
    with pytest.raises(
        ValueError,
        match="column 11 of .*train.csv should be 'Edema', but is 'Fracture'",
    ):
        _run_cli("prepare-splits", manifest, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_merge_deliveries_reuses_saved_table_settings(spark, tmp_path):
    manifest, first_delivery, second_delivery = (
        _write_manifest(tmp_path / f"{start}.csv", range(start, start + 3))
        for start in (0, 2, 4)
    )
    _run_cli(
        "merge-deliveries",
        first_delivery,
        tmp_path / "table",
        "--create-from",
        manifest,
        "--weight",
        "all=1",
        "--blank",
        0.5,
    )
    _run_cli("merge-deliveries", second_delivery, tmp_path / "table")
    assert (
        read_prepared_table(spark, f"{tmp_path}/table")
        .select("split", "edema")
        .collect()
        == [("all", 0.5)] * 7
    )


@pytest.mark.parametrize("mode", ["mean_of_stds", "pooled", "legacy"])
def test_image_statistics_from_directory(tiny_dir, tree, tmp_path, mode):
    images = load_rgb_images(tiny_dir)
    _run_cli(
        "image-statistics", tree, tmp_path / "out", "--limit", 40, "--std-mode", mode
    )

    sample = [
        images[path] for path in sorted(load_rgb_images(tiny_dir, "xray/train/"))[:40]
    ]
    means, stds = np.reshape(compute_channel_stats(sample), (2, 3))
    pooled = np.concatenate([rgb.reshape(-1, 3) for rgb in sample]).std(axis=0) / 255
    expected = {"mean_of_stds": stds, "pooled": pooled, "legacy": stds / 40}[mode]
    assert_close(
        np.loadtxt(tmp_path / "out/image_statistics.csv", delimiter=","),
        [*means, *expected],
    )


def test_jobs_accept_image_directory(spark, tiny_dir, tree, tmp_path):
    *manifests, network = _table_paths(
        tiny_dir, "train_manifest", "test_manifest", "frozen_network"
    )
    _run_cli(
        "extract-features",
        tree,
        network,
        tmp_path / "features",
        "--images-per-part",
        70,
    )
    assert len(list(tmp_path.glob("features/*/features"))) == 2
    assert (
        collect_by_path(read_features(spark, f"{tmp_path}/features")).keys()
        == load_rgb_images(tiny_dir).keys()
    )

    _run_cli("open-listed", *manifests, tree, tmp_path / "listed")
    _run_cli("audit-images", *manifests, tree, tmp_path / "audit")
    _run_cli("study", *manifests, tree, network, tmp_path / "study", "--epochs", 1)
    assert all(
        list(tmp_path.glob(pattern))
        for pattern in ("listed/status=ok", "audit/_SUCCESS", "study/*/*/confusion")
    )


def test_extract_train_and_evaluate_pipeline(spark, tiny_dir, tmp_path):
    train_manifest, test_manifest = _table_paths(
        tiny_dir, "train_manifest", "test_manifest"
    )
    features = tmp_path / "features"
    options = "--epochs 2 --batch-size 8 --learning-rate 0.1 --weight-decay 0.001"
    _run_cli(
        "extract-features",
        *_table_paths(tiny_dir, "image_files", "frozen_network"),
        features,
    )
    _run_cli(
        "train-head",
        train_manifest,
        test_manifest,
        features,
        tmp_path / "run",
        "--n-features",
        32,
        *options.split(),
    )
    _run_cli(
        "test-report",
        tmp_path / "run/head",
        test_manifest,
        features,
        tmp_path / "again",
        "--n-features",
        32,
    )
    assert spark.read.parquet(f"{tmp_path}/run/history").count() == 2
    original_report, rerun_report = (
        spark.read.parquet(f"{tmp_path}/{name}/report").collect()
        for name in ("run/test/0*", "again")
    )
    assert {row.finding: row.auc for row in original_report} == {
        row.finding: row.auc for row in rerun_report
    }


def test_extract_features_and_study_support_onnx_model(spark, tiny_dir, tmp_path):
    pytest.importorskip("onnxruntime")
    network = tmp_path / "pooling.onnx"
    network.write_bytes(make_pooling_onnx_model())
    _run_cli(
        "extract-features",
        *_table_paths(tiny_dir, "image_files"),
        network,
        tmp_path / "features",
    )
    extracted = collect_by_path(read_features(spark, f"{tmp_path}/features"))
    for path, rgb in load_rgb_images(tiny_dir).items():
        np.testing.assert_allclose(
            extracted[path]["features"],
            normalize(resize(rgb)).mean(axis=(0, 1)),
            atol=0.01,
        )

    inputs = _table_paths(tiny_dir, "train_manifest", "test_manifest", "image_files")
    _run_cli("study", *inputs, network, tmp_path / "study", "--epochs", 1)
    (model_path,) = tmp_path.glob("study/training/*/model/*/model.npz")
    assert np.load(model_path)["values"].shape == (14, 4)


@pytest.mark.parametrize(
    ("command", "tables", "options", "written"),
    [
        ("update-statistics", "image_files", "", "image_statistics.csv"),
        (
            "train-transfer",
            "train_manifest test_manifest image_files frozen_network",
            "--epochs 1",
            "test/*/confusion",
        ),
        (
            "train-network",
            "train_manifest test_manifest image_files",
            "--epochs 1",
            "model/*/model.npz",
        ),
        (
            "study",
            "train_manifest test_manifest image_files frozen_network",
            "--stop-after splits",
            "*/*/valid.csv",
        ),
        ("evaluate", "pass_outputs", "", "history"),
        (
            "export",
            "test_scores",
            "--header ID P",
            "*/predictions/run_id=*/finding=edema",
        ),
    ],
)
def test_job_writes_expected_output(
    tiny_dir, tmp_path, command, tables, options, written
):
    _run_cli(
        command, *_table_paths(tiny_dir, *tables.split()), tmp_path, *options.split()
    )
    assert list(tmp_path.glob(written))


@pytest.mark.parametrize(
    "name", ["splits", "statistics", "scores", "passes", "curves", "confusion"]
)
def test_stream_processes_available_data_and_commits(tiny_dir, tmp_path, name):
    _run_cli("stream", name, tiny_dir, tmp_path)
    assert (tmp_path / "checkpoint/commits/0").exists()


def test_query_prints_or_writes_results(spark, tiny_dir, tmp_path, capsys):
    _run_cli("query", "split_sizes", tiny_dir)
    assert "n_patients" in capsys.readouterr().out
    _run_cli("query", "split_sizes", tiny_dir, "--output", tmp_path / "sizes")
    assert spark.read.parquet(f"{tmp_path}/sizes").count() == 4


APPLICATION_PER_QUERY_SCRIPT = """
import sys
from pyspark.sql import SparkSession

repository, data_dir, *queries = sys.argv[1:]
sys.path.append(repository)
from rayfold.cli import main

for query in queries:
    main(["query", query, data_dir])
    SparkSession.active().stop()
"""
