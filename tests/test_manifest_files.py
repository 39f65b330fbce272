"""Tests for split files, delivery ingestion and merges. The corrupt lines are synthetic test data."""

import csv
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from rayfold.operators import manifests
from rayfold.operators.labels import LabelPolicy
from rayfold.operators.splits import Preparation
from rayfold.plans import preparation
from rayfold.schema import MANIFEST, MANIFEST_HEADER
from rayfold.sources.manifests import (
    load_split,
    read_delivery_lines,
    read_manifest,
    read_split,
    write_splits,
)
from rayfold.sources.tables import read_table, read_tables
from tests.datasets import make_manifest_row, timestamp_at
from tests.helpers import assert_same_rows, table

HEADER = ",".join(MANIFEST_HEADER)
BLANK_LABELS = "," * 13


@pytest.mark.parametrize("single_file", [False, True])
def test_split_files_match_returned_rows(spark, awkward_dir, tmp_path, single_file):
    manifest = read_table(spark, awkward_dir, "train_manifest").repartition(3)
    settings = Preparation(
        LabelPolicy(0.33, 1.0), {"train": 2, "valid": 1, "spare": 0}, seed=3
    )
    prepared = preparation.write_prepared_splits(
        manifest, str(tmp_path), settings, single_file=single_file
    )
    for name in settings.weights:
        assert (tmp_path / f"train_{name}.csv").is_file() == single_file
        expected = prepared.filter(col("split") == name).drop("split")
        assert_same_rows(read_split(spark, str(tmp_path), f"train_{name}"), expected)
    assert (
        spark.read.parquet(f"{tmp_path}/no_patient").count()
        == manifest.count() - prepared.count()
        > 0
    )


def test_special_characters_round_trip_as_standard_csv(spark, tmp_path):
    paths = [
        "",
        " ",
        '"',
        '""',
        "a\\",
        '\\"',
        "a\rb",
        "\r",
        "a\r\nb",
        "\n",
        "#a",
        "\ta\t",
        "\ufeffa",
        "null",
        "😷",
    ]
    paths += MANIFEST_HEADER[:1]
    manifest = table(
        spark,
        "train_manifest",
        [make_manifest_row(path, 1e-7, float("inf")) for path in [*paths, None]],
    )
    write_splits({"odd": manifest}, str(tmp_path), single_file=True)
    assert_same_rows(read_split(spark, str(tmp_path), "odd"), manifest)
    with open(tmp_path / "odd.csv", newline="", encoding="utf-8") as file:
        header, *rows = csv.reader(file)
    assert tuple(header) == MANIFEST_HEADER
    assert sorted(row[0] for row in rows) == sorted([*paths, ""])


def test_existing_split_files_are_never_overwritten(spark, tmp_path):
    (tmp_path / "train_valid.csv").write_text("earlier work")
    with pytest.raises(FileExistsError, match="train_valid"):
        preparation.write_prepared_splits(
            table(spark, "train_manifest", [make_manifest_row("a/b/c")]), str(tmp_path)
        )
    assert [(path.name, path.read_text()) for path in tmp_path.iterdir()] == [
        ("train_valid.csv", "earlier work")
    ]


def test_missing_split_error_includes_split_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no split named 'train_train'"):
        load_split(spark, str(tmp_path), "train_train")


@pytest.mark.parametrize(
    "change",
    [
        lambda df: df.drop("fracture"),
        lambda df: df.withColumn("extra", lit(1)),
        lambda df: df.withColumn("edema", lit(1)),
        lambda df: df.select(*reversed(df.columns)),
    ],
    ids=["missing", "extra", "type", "order"],
)
def test_rejects_manifest_with_schema_mismatch(spark, tmp_path, change):
    with pytest.raises(ValueError, match="manifest column"):
        preparation.write_prepared_splits(
            change(table(spark, "train_manifest", [])), str(tmp_path)
        )


def test_parse_lines_assigns_expected_status(spark):
    expected = {
        f"a,F,1,,,1{BLANK_LABELS}\r": ("ok", "a"),
        f'" a,""b"" ","","1",,,"-1.0"{BLANK_LABELS}': ("ok", ' a,"b" '),
        f"a ,F,,,,+1.00{BLANK_LABELS}": ("ok", "a "),
        None: ("blank", None),
        "\r": ("blank", None),
        " ": ("field_count", None),
        '""': ("field_count", None),
        f"a,F,1,,,1{BLANK_LABELS},": ("field_count", None),
        f'a,F,1,,"AP,1{BLANK_LABELS}': ("field_count", None),
        'x"y"' * 50_000: ("field_count", None),
        f'"",F,1,,,1{BLANK_LABELS}': ("bad_value", None),
        f"a,F,1.5,,,1{BLANK_LABELS}": ("bad_value", None),
        f"a,F,2147483648,,,1{BLANK_LABELS}": ("bad_value", None),
        f"a,F,1,,,0.5{BLANK_LABELS}": ("bad_value", None),
        f"a,F,1,,, 1{BLANK_LABELS}": ("bad_value", None),
        f"a,F,1,,,1{BLANK_LABELS}\r\r": ("bad_value", None),
        HEADER: ("bad_value", None),
    }
    lines = table(
        spark,
        "manifest_lines",
        [
            (1, i, timestamp_at(0), text)
            for i, text in enumerate([HEADER, *expected], 1)
        ],
    )
    parsed = (
        manifests.parse_lines(lines).orderBy("line_no").select("status", "image_path")
    )
    assert parsed.collect() == list(expected.values())


def test_blank_and_integer_csv_labels_are_read_as_doubles(spark, tmp_path):
    (tmp_path / "train.csv").write_bytes(
        f"\ufeff{HEADER}\r\na/b/c,Male,,Frontal,,1{BLANK_LABELS}\r\n".encode()
    )
    manifest = read_manifest(spark, str(tmp_path / "train.csv"))
    assert manifest.schema == MANIFEST
    assert manifest.collect() == [
        ("a/b/c", "Male", None, "Frontal", None, 1.0, *[None] * 13)
    ]


@pytest.mark.parametrize("multi_line", [False, True])
def test_validates_header_of_every_file(spark, tmp_path, multi_line):
    swapped_header = (
        HEADER.replace("Edema", "?")
        .replace("Fracture", "Edema")
        .replace("?", "Fracture")
    )
    (tmp_path / "large.csv").write_text(
        "\n".join([f"\ufeff{HEADER}", *[f"a/b/c,,,,,1{BLANK_LABELS}"] * 9])
    )
    assert len(read_manifest(spark, str(tmp_path), multi_line).collect()) == 9
    (tmp_path / "small.csv").write_text(f"{swapped_header}\na/b/d,,,,,1{BLANK_LABELS}")
    with pytest.raises(Exception, match="small.csv"):
        read_manifest(spark, str(tmp_path), multi_line).collect()


def test_ingest_numbers_lines_across_partitions_and_quarantines_malformed_lines(
    spark, tmp_path
):
    input_dir = tmp_path / "deliveries"
    input_dir.mkdir()
    for name, n_lines in {"monday": 400, "tuesday": 3}.items():
        lines = [
            f"{name}/train/patient{line_no},Male,{line_no},,,1{BLANK_LABELS}"
            for line_no in range(2, n_lines)
        ]
        (input_dir / f"{name}.csv").write_bytes(
            "\r\n".join([HEADER, *lines, "junk"]).encode()
        )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        parsed = preparation.ingest_deliveries(
            read_delivery_lines(spark, str(input_dir)), str(tmp_path)
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert (
        parsed.filter("age = line_no").count()
        == spark.read.parquet(f"{tmp_path}/lines/status=ok").count()
        == 399
    )
    quarantined = spark.read.parquet(f"{tmp_path}/lines/status=field_count").select(
        "line_no", "line_text"
    )
    assert sorted(quarantined.collect()) == [(3, "junk"), (400, "junk")]


def test_invalid_rows_are_written_with_violated_rules(spark, tmp_path):
    train = table(
        spark,
        "train_manifest",
        [
            make_manifest_row("a/b/c", 1),
            make_manifest_row("x", 2),
            make_manifest_row("x", None),
        ],
    )
    preparation.validate_manifests(
        train,
        table(spark, "test_manifest", [make_manifest_row("a/b/c")]),
        str(tmp_path),
    )
    failing_rows = spark.read.parquet(f"{tmp_path}/failing_rows").select(
        "manifest", "image_path", "broken_rules"
    )
    assert sorted(failing_rows.collect()) == [
        ("test", "a/b/c", ["bad_label"]),
        ("train", "x", ["no_patient", "repeated_path", "conflicting_labels"]),
        (
            "train",
            "x",
            ["no_patient", "repeated_path", "conflicting_labels", "bad_label"],
        ),
    ]


def test_merge_is_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    manifest, lines = read_tables(
        spark, awkward_dir, "train_manifest", "manifest_lines"
    )
    for name in ("at_once", "bit_by_bit"):
        preparation.create_prepared_table(manifest, f"{tmp_path}/{name}")
    for delivery_ids in ([1, 9], [5, 2], [9, 5]):
        batch_lines = lines.filter(col("delivery_id").isin(delivery_ids))
        preparation.merge_into_prepared_table(batch_lines, f"{tmp_path}/bit_by_bit")
    expected = preparation.merge_into_prepared_table(lines, f"{tmp_path}/at_once")
    assert_same_rows(
        preparation.read_prepared_table(spark, f"{tmp_path}/bit_by_bit"), expected
    )
    (quarantine_dir,) = Path(tmp_path, "at_once").glob("*/quarantine")
    reasons = {
        row.reason
        for row in spark.read.parquet(str(quarantine_dir))
        .filter("line_text IS NOT NULL")
        .collect()
    }
    assert reasons == {"blank", "field_count", "bad_value", "no_patient"}


def test_small_merges_are_compacted_without_full_table_rewrite(spark, tmp_path):
    rows = [make_manifest_row(f"a/b/{i % 50}") for i in range(100)]
    preparation.create_prepared_table(
        table(spark, "train_manifest", rows), str(tmp_path)
    )
    for i, patient_id in enumerate([0, 1, 0, 77, 2, 1]):
        line = (i, 2, timestamp_at(-i), f"a/b/{patient_id},,{i},,,1{BLANK_LABELS}")
        merged = preparation.merge_into_prepared_table(
            table(spark, "manifest_lines", [line]), str(tmp_path)
        )
        assert len({path.rpartition("/")[0] for path in merged.inputFiles()}) <= 3
    rows_per_version = [
        spark.read.parquet(str(rows_dir)).count()
        for rows_dir in sorted(tmp_path.glob("*/rows"))[1:]
    ]
    assert max(rows_per_version) <= 4 and merged.count() == 98
    ages = dict(
        merged.filter("delivery_id IS NOT NULL").select("image_path", "age").collect()
    )
    assert ages == {"a/b/0": 0, "a/b/1": 1, "a/b/77": 3, "a/b/2": 4}


def test_failed_merge_leaves_table_unchanged(spark, awkward_dir, tmp_path, monkeypatch):
    manifest, lines = read_tables(
        spark, awkward_dir, "train_manifest", "manifest_lines"
    )
    preparation.create_prepared_table(manifest, str(tmp_path))
    before = preparation.read_prepared_table(spark, str(tmp_path)).toArrow()
    monkeypatch.setattr(manifests, "rejected_lines", lambda _: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        preparation.merge_into_prepared_table(lines, str(tmp_path))
    assert_same_rows(preparation.read_prepared_table(spark, str(tmp_path)), before)
