"""Small synthetic test tables. All rows, including the corrupt lines and files, are generated."""

import random
import struct
import zlib
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from rayfold.schema import FINDINGS, MANIFEST_HEADER
from tests.brute_force import png_filter_predictor

NAN, INF = float("nan"), float("inf")

_STRING = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_TIMESTAMP = pa.timestamp("us", "UTC")
_FLOAT_ARRAY = pa.list_(pa.float32())
_DOUBLE_ARRAY = pa.list_(pa.float64())
_BATCH_COLUMNS = {
    "run_id": _LONG,
    "epoch_no": _INT,
    "phase": _STRING,
    "batch_no": _LONG,
}
_METADATA_COLUMNS = {
    "image_path": _STRING,
    "sex": _STRING,
    "age": _INT,
    "frontal_lateral": _STRING,
    "ap_pa": _STRING,
}
_TABLE_COLUMNS = {
    "train_manifest": _METADATA_COLUMNS | dict.fromkeys(FINDINGS, _DOUBLE),
    "test_manifest": _METADATA_COLUMNS | dict.fromkeys(FINDINGS, _DOUBLE),
    "manifest_lines": {
        "delivery_id": _LONG,
        "line_no": _LONG,
        "received_at": _TIMESTAMP,
        "line_text": _STRING,
    },
    "image_files": {
        "image_path": _STRING,
        "modified_at": _TIMESTAMP,
        "file_bytes": pa.binary(),
    },
    "image_features": {"image_path": _STRING, "features": _FLOAT_ARRAY},
    "pass_outputs": _BATCH_COLUMNS
    | {
        "slot_no": _INT,
        "targets": _FLOAT_ARRAY,
        "scores": _FLOAT_ARRAY,
        "logged_at": _TIMESTAMP,
    },
    "test_scores": {
        "run_id": _LONG,
        "image_path": _STRING,
        "scores": _FLOAT_ARRAY,
        "scored_at": _TIMESTAMP,
    },
    "batch_log": _BATCH_COLUMNS
    | {
        "batch_size": _INT,
        "loss": _DOUBLE,
        "auc": _DOUBLE,
        "finding_aucs": _DOUBLE_ARRAY,
        "logged_at": _TIMESTAMP,
    },
    "training_runs": {
        "run_id": _LONG,
        "policy_name": _STRING,
        "architecture": _STRING,
        "pretrained": pa.bool_(),
    }
    | {"learning_rate": _DOUBLE, "started_at": _TIMESTAMP, "stats_line": _STRING},
    "label_policies": {
        "policy_name": _STRING,
        "finding": _STRING,
        "blank_value": _DOUBLE,
        "uncertain_value": _DOUBLE,
    },
    "saved_heads": {
        "run_id": _LONG,
        "finding": _STRING,
        "weights": _DOUBLE_ARRAY,
        "bias": _DOUBLE,
    },
    "frozen_network": {
        "layer_no": _INT,
        "unit_no": _INT,
        "weights": _DOUBLE_ARRAY,
        "bias": _DOUBLE,
    },
}

EDGE_CASE_PATHS = [
    "",
    " ",
    "view.png",
    "xray/train",
    "xray/train/",
    "xray/train//patient1/view.png",
    "/xray/train/patient1/view.png",
    "xray/Train/Patient1/view.png",
    " xray/train/patient2/view.png ",
    'xray/train/patient3/view,"retake".png',
    "xray/train/patient4/50%+dose (copy).png",
    "xray/train/patiént5/répété.png",
    "xray\\train\\patient6\\view.png",
    "#xray/train/patient7/two\nlines.png",
]


def timestamp_at(hours: float) -> datetime:
    """Return the UTC timestamp `hours` after the start of the study."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def to_arrow(table_name: str, rows: Sequence[Sequence]) -> pa.Table:
    """Convert rows to an Arrow table with the named table's schema."""
    schema = pa.schema(_TABLE_COLUMNS[table_name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write each table to `data_dir` as Parquet and return the directory path."""
    data_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(to_arrow(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def make_manifest_row(path: str | None, *labels: float | None) -> tuple:
    """Build a manifest row with the given leading labels, padding the rest with nulls."""
    return (
        path,
        "Female",
        50,
        "Frontal",
        "AP",
        *labels,
        *[None] * (len(FINDINGS) - len(labels)),
    )


def encode_png_chunk(chunk_type: bytes, data: bytes) -> bytes:
    """Encode a PNG chunk: length, type, data and CRC."""
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def encode_png(
    pixels: np.ndarray, filters: Sequence[int] = (0,), n_sections: int = 1
) -> bytes:
    """Encode (height, width, channels) 8-bit pixels as a PNG, cycling through `filters` by scanline."""
    height, width, channels = pixels.shape
    data = bytearray()
    prev_row = [0] * (channels * (width + 1))
    for row_no, row in enumerate(pixels.reshape(height, -1).tolist()):
        filter_type = filters[row_no % len(filters)]
        row = [0] * channels + row
        data.append(filter_type)
        for x in range(channels, len(row)):
            data.append(
                (
                    row[x]
                    - png_filter_predictor(
                        filter_type,
                        row[x - channels],
                        prev_row[x],
                        prev_row[x - channels],
                    )
                )
                % 256
            )
        prev_row = row
    header = struct.pack(
        ">IIBBBBB", width, height, 8, {1: 0, 3: 2, 4: 6}[channels], 0, 0, 0
    )
    parts = np.array_split(np.frombuffer(zlib.compress(data), np.uint8), n_sections)
    idat_chunks = b"".join(encode_png_chunk(b"IDAT", part.tobytes()) for part in parts)
    return (
        b"\x89PNG\r\n\x1a\n"
        + encode_png_chunk(b"IHDR", header)
        + idat_chunks
        + encode_png_chunk(b"IEND", b"")
    )


def make_pooling_onnx_model() -> bytes:
    """Build an ONNX model that averages each of its three input channels, encoding the protobuf by hand."""

    def encode_varint_field(field_number: int, value: int) -> bytes:
        return bytes([field_number << 3, value])

    def encode_bytes_field(field_number: int, *parts: bytes) -> bytes:
        return bytes([field_number << 3 | 2, sum(map(len, parts))]) + b"".join(parts)

    float_tensor_type = encode_bytes_field(
        2, encode_bytes_field(1, encode_varint_field(1, 1))
    )
    node = encode_bytes_field(
        1,
        encode_bytes_field(1, b"x"),
        encode_bytes_field(2, b"y"),
        encode_bytes_field(4, b"GlobalAveragePool"),
    )
    graph_io = encode_bytes_field(
        11, encode_bytes_field(1, b"x"), float_tensor_type
    ) + encode_bytes_field(12, encode_bytes_field(1, b"y"), float_tensor_type)
    return (
        encode_varint_field(1, 8)
        + encode_bytes_field(7, node, encode_bytes_field(2, b"pool"), graph_io)
        + encode_bytes_field(8, encode_varint_field(2, 13))
    )


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate a small version of every study table, with duplicates, ties, nulls and corrupt values."""
    rng = random.Random(7)
    train_paths = [
        f"xray/train/patient{i % 3 and i % 40}/study{i}/view.png" for i in range(90)
    ] + EDGE_CASE_PATHS
    test_paths = [
        f"xray/test/patient{35 + i % 12}/study{i}/view.png" for i in range(30)
    ] + EDGE_CASE_PATHS
    return {
        "train_manifest": _make_manifest_rows(
            rng, train_paths, [None, None, 0.0, 1.0, -1.0] * 30 + [2.0, NAN, 0.5, -0.0]
        ),
        "test_manifest": _make_manifest_rows(
            rng, test_paths, [0.0, 0.0, 1.0] * 6 + [None, -1.0, 0.5, NAN]
        ),
        "manifest_lines": _make_manifest_lines(rng, train_paths),
        "image_files": _make_image_file_rows(
            rng,
            sorted({*train_paths[5:], *test_paths[3:], "xray/backup/old.png", "notes"}),
        ),
        "image_features": [
            (path, _maybe_corrupt(rng, [rng.gauss(0, 1) for _ in range(64)]))
            for path in sorted({*train_paths[3:], *test_paths[2:], "unlisted"})
        ],
        "pass_outputs": _make_output_rows(rng),
        "test_scores": _make_test_score_rows(rng, test_paths),
        "batch_log": _make_log_rows(rng),
        "training_runs": _make_run_rows(),
        "label_policies": [
            *(("zeros", finding, 0.0, 0.0) for finding in FINDINGS),
            *(("soft", finding, 0.33, 0.66) for finding in FINDINGS),
            ('it\'s "mixed"', "edema", 0.33, 1.0),
        ],
        "saved_heads": [
            (
                run_id,
                finding,
                [rng.gauss(0, stddev) for _ in range(64)],
                rng.gauss(0, stddev),
            )
            for run_id, stddev in ((1, 0.1), (2, 0.0), (3, 0.4))
            for finding in reversed(FINDINGS)
        ],
        "frozen_network": [
            (
                layer_no,
                unit_no,
                [rng.gauss(0, 0.1) for _ in range(n_inputs)],
                rng.gauss(0, 0.3),
            )
            for layer_no, n_units, n_inputs in ((2, 14, 32), (1, 32, 147))
            for unit_no in reversed(range(n_units))
        ],
    }


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 5) + [rows[len(rows) // 3]] * 20
    return rng.sample(rows, len(rows))


def _maybe_corrupt(
    rng: random.Random, values: list[float]
) -> list[float | None] | None:
    if rng.random() < 0.85:
        return values
    return rng.choice(
        [
            None,
            [],
            values[1:],
            [*values, 0.5],
            *([bad_value, *values[1:]] for bad_value in (None, NAN, INF, -1.5)),
        ]
    )


def _make_scores(rng: random.Random) -> list[float | None] | None:
    return _maybe_corrupt(
        rng,
        [
            rng.choice([0.0, 0.25, 0.5, 0.55, 1.0, rng.random(), rng.random()])
            for _ in FINDINGS
        ],
    )


def _make_manifest_rows(
    rng: random.Random, paths: list[str], labels: list[float | None]
) -> list[tuple]:
    string_values = [None, "", "AP", "ap", " AP", 'AP, "portable"', "Féminin"]
    rows = [
        (
            path,
            rng.choice(string_values),
            rng.choice([None, 0, 63]),
            *rng.choices(string_values, k=2),
            *rng.choices(labels, k=14),
        )
        for path in [*paths, None, None, *paths[::9]]
    ]
    return _with_duplicates(rng, rows)


def _make_manifest_lines(rng: random.Random, paths: list[str]) -> list[tuple]:
    def make_line() -> str | None:
        path = rng.choice(
            [*paths[::4], *EDGE_CASE_PATHS[:-1], "xray/train/newcomer/view.png"]
        )
        age = rng.choice(["", "40", "-3", "+7"] * 5 + ["n/a", " 40", "2147483648"])
        labels = rng.choices(
            ["", "1", "1.0", "0", "0.00", "-1", "-1.0"] * 40
            + ["2", "yes", "NaN", "1 ", "1d"],
            k=14,
        )
        fields = [path, "Male", age, "", rng.choice(["AP", 'AP, "portable"']), *labels]
        quote_all = rng.random() < 0.2
        quoted = (
            '"' + field.replace('"', '""') + '"' if quote_all or "," in field else field
            for field in fields
        )
        line = ",".join(quoted)
        return rng.choice(
            [line, line + "\r"] * 10
            + [None, "", "\r", line + ",", line[:20], '"' + line, header]
        )

    header = ",".join(MANIFEST_HEADER)
    return [
        (
            delivery_id,
            line_no,
            timestamp_at(hour),
            "\ufeff" + header if line_no == 1 else make_line(),
        )
        for delivery_id, hour in ((5, 1), (2, 30), (9, 30), (1, 80))
        for line_no in range(1, 60)
    ]


def _make_image_file_rows(rng: random.Random, paths: list[str]) -> list[tuple]:
    def make_file_bytes(index: int) -> bytes | None:
        shape = (
            *[(1, 1), (1, 5), (6, 1), (9, 12), (20, 17), (7, 7)][index % 6],
            rng.choice([1, 1, 3, 4]),
        )
        shape = {20: (224, 224, 3), 21: (240, 500, 1)}.get(index, shape)
        pixels = (
            np.random.default_rng(index).integers(0, 256, shape)
            if index % 11
            else np.full(shape, index % 2 * 77)
        )
        png = encode_png(pixels, rng.sample(range(5), 5), rng.choice([1, 3]))
        corrupt_files = [None, b"", b"<html>busy</html>", png[:40], png[:-1], png[:-12]]
        return corrupt_files[index // 9 % len(corrupt_files)] if index % 9 == 0 else png

    return [
        (path, timestamp_at(rng.uniform(0, 120)), make_file_bytes(index))
        for index, path in enumerate(paths)
    ]


def _make_output_rows(rng: random.Random) -> list[tuple]:
    rows = [
        (
            *batch_key,
            slot_no,
            _maybe_corrupt(rng, rng.choices([0.0, 0.0, 1.0, 0.66], k=14)),
            _make_scores(rng),
            timestamp_at(slot_no),
        )
        for batch_key in product([1, 2, 3, 4], [0, 1], ["train", "valid"], [0, 1, 7])
        for slot_no in range(rng.choice([0, 1, 2, 9, 64]))
    ]
    return _with_duplicates(
        rng, [*rows, (5, 0, "train", 0, 0, None, [NAN] * 14, timestamp_at(0))]
    )


def _make_test_score_rows(rng: random.Random, paths: list[str]) -> list[tuple]:
    rows = [
        (run_id, path, _make_scores(rng), timestamp_at(hour))
        for run_id, path in product([1, 2, 3, 5], [*paths, "unlisted"])
        for hour in range(rng.choice([0, 1, 1, 1, 3]))
    ]
    return _with_duplicates(
        rng,
        [
            *rows,
            (6, "unlisted", [0.5] * 14, timestamp_at(0)),
            (7, paths[0], None, timestamp_at(0)),
        ],
    )


def _make_log_rows(rng: random.Random) -> list[tuple]:
    def maybe_corrupt_metric(value: float) -> float | None:
        return rng.choice([value] * 20 + [None, NAN, INF])

    def make_batch_metrics(run_id: int) -> tuple:
        auc = {3: 0.0, 4: 0.7}.get(run_id, rng.random())
        batch_size = rng.choice([64] * 8 + [5, 0, -1, None])
        return (
            batch_size,
            maybe_corrupt_metric(rng.random()),
            maybe_corrupt_metric(auc),
            _maybe_corrupt(rng, [rng.random() for _ in FINDINGS]),
        )

    rows = [
        (*batch_key, *make_batch_metrics(batch_key[0]), timestamp_at(hour))
        for batch_key in product(
            [1, 2, 3, 4],
            range(4),
            ["train", "valid"],
            [0, 1, 2, 10, 4090, 4100, 10**10],
        )
        for hour in range(rng.choice([0, 1, 1, 2]))
    ]
    return _with_duplicates(
        rng, [*rows, (5, 0, "train", 0, 64, NAN, 0.5, None, timestamp_at(0))]
    )


def _make_run_rows() -> list[tuple]:
    stats_lines = [
        "0.5, 0.4, 0.3, 0.2, 0.1, 0.05",
        " -.5 ,4e-1,+3.,1.5E-4,1,2 ",
        None,
        "",
        "0.5; 0.4; 0.3; 0.2; 0.1; 0.05",
        "0.5, 0.4, 0.3, 0.2, 0.1",
        "0.5, 0.4, 0.3, 0.2, 0.1, 0.05,",
        *(
            f"0.5, 0.4, 0.3, 0.2, 0.1, {last}"
            for last in ("0", "-1", "NaN", "Infinity", "1e999", "1d", "\t1", "")
        ),
    ]
    policies = ["zeros", "soft", 'it\'s "mixed"']
    return [
        (
            run_id,
            policies[run_id % 3],
            "deep" if run_id % 4 else "wide",
            run_id > len(stats_lines),
            0.001,
            timestamp_at(0),
            line,
        )
        for run_id, line in enumerate([*stats_lines, None, stats_lines[0]], start=1)
    ]
