"""Brute-force reference implementations for tests, written independently of the library code."""

import colorsys
import hashlib
import struct
import zlib
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow.parquet as pq

from rayfold.schema import FINDINGS

IMAGENET_STATS = np.array([0.485, 0.456, 0.406, 0.229, 0.224, 0.225])


@cache
def rows_of(data_dir: str, name: str) -> list[dict]:
    """Read a Parquet table into a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def get_patient_split(path: str | None) -> str | None:
    """Assign a split by hashing the patient ID in `path`, or return None if it has none."""
    segments = (path or "").split("/")
    if len(segments) < 3:
        return None
    return (
        "train"
        if int(hashlib.md5(f"6250:{segments[2]}".encode()).hexdigest()[:8], 16) / 2**32
        < 0.75
        else "valid"
    )


def png_filter_predictor(filter_type: int, left: int, up: int, upper_left: int) -> int:
    """Return the predicted byte for a PNG scanline filter."""
    paeth = min(
        (left, up, upper_left),
        key=lambda neighbour: abs(left + up - upper_left - neighbour),
    )
    return [0, left, up, (left + up) // 2, paeth][filter_type]


def decode_png(data: bytes | None) -> np.ndarray | None:
    """Decode a PNG byte by byte into a (height, width, channels) array, or return None if it is not a complete PNG."""
    if (
        not data
        or not data.startswith(b"\x89PNG")
        or not data.endswith(b"IEND\xaeB`\x82")
    ):
        return None
    width, height, _, colour_type = struct.unpack(">IIBB", data[16:26])
    channels = {0: 1, 2: 3, 6: 4}[colour_type]
    offset = 8
    compressed = b""
    while offset < len(data):
        length = int.from_bytes(data[offset : offset + 4])
        compressed += (
            data[offset + 8 : offset + 8 + length]
            if data[offset + 4 : offset + 8] == b"IDAT"
            else b""
        )
        offset += length + 12
    stream = iter(zlib.decompress(compressed))
    rows = [[0] * (channels * (width + 1))]
    for _ in range(height):
        ftype, row = next(stream), [0] * channels
        for x in range(width * channels):
            row.append(
                (
                    next(stream)
                    + png_filter_predictor(
                        ftype, row[x], rows[-1][x + channels], rows[-1][x]
                    )
                )
                % 256
            )
        rows.append(row)
    return np.array(rows, np.uint8)[1:, channels:].reshape(height, width, channels)


@cache
def stored_pictures(data_dir: str) -> dict[str, np.ndarray]:
    """Decode a study's readable images, keyed by path."""
    decoded = (
        (row["image_path"], decode_png(row["file_bytes"]))
        for row in rows_of(data_dir, "image_files")
    )
    return {path: pixels for path, pixels in decoded if pixels is not None}


def load_rgb_images(data_dir: str, folder: str = "") -> dict[str, np.ndarray]:
    """Load a folder's readable images as RGB arrays, keyed by path."""
    return {
        path: pixels[:, :, [0, 0, 0] if pixels.shape[2] == 1 else [0, 1, 2]]
        for path, pixels in stored_pictures(data_dir).items()
        if path.startswith(folder)
    }


def compute_channel_stats(images: Sequence[np.ndarray]) -> list[float | None]:
    """Average the per-image RGB channel means and standard deviations, scaled to [0, 1]."""
    image_stats = [[*rgb.mean(axis=(0, 1)), *rgb.std(axis=(0, 1))] for rgb in images]
    return list(np.mean(image_stats, axis=0) / 255) if image_stats else [None] * 6


@cache
def _axis_weights(length: int, size: int) -> np.ndarray:
    scale = length / size
    rows = [
        [
            max(0, 1 - abs(j + 0.5 - (i + 0.5) * scale) / max(scale, 1))
            for j in range(length)
        ]
        for i in range(size)
    ]
    return np.array([np.divide(row, sum(row)) for row in rows])


def resize(rgb: np.ndarray, size: int = 224) -> np.ndarray:
    """Resize an image with bilinear interpolation, without rounding."""
    row_weights = _axis_weights(rgb.shape[0], size)
    col_weights = _axis_weights(rgb.shape[1], size)
    return np.dstack(
        [
            row_weights @ np.array(rgb[:, :, channel], float) @ col_weights.T
            for channel in range(3)
        ]
    )


def jitter(rgb: np.ndarray, factors: Sequence[float], step_order: str) -> np.ndarray:
    """Apply colour jitter in `step_order`, without rounding."""
    rgb = rgb.astype(float)
    for step in step_order:
        factor = factors["bcsh".index(step)]
        gray = (rgb @ [0.299, 0.587, 0.114])[:, :, None]
        if step != "h":
            rgb = np.clip(
                factor * rgb
                + (1 - factor) * {"b": 0, "c": gray.mean(), "s": gray}[step],
                0,
                255,
            )
        elif np.ptp(rgb, axis=2).any():
            hsv = (colorsys.rgb_to_hsv(*pixel) for pixel in rgb.reshape(-1, 3).tolist())
            rgb = np.reshape(
                [colorsys.hsv_to_rgb((h + factor) % 1, s, v) for h, s, v in hsv],
                rgb.shape,
            )
    return rgb


def normalize(rgb: np.ndarray, stats: Sequence[float] = IMAGENET_STATS) -> np.ndarray:
    """Normalize an image per channel, keeping the (height, width, channels) layout."""
    return (rgb / 255 - stats[:3]) / stats[3:]


def diagonal(rgb: np.ndarray) -> np.ndarray:
    """Concatenate the main diagonals of the red, green and blue channels."""
    return np.concatenate([np.diag(rgb[:, :, channel]) for channel in range(3)])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Apply the logistic function."""
    return 1 / (1 + np.exp(-logits))


def apply_network_layer(data_dir: str, layer_no: int, inputs: np.ndarray) -> np.ndarray:
    """Compute the pre-activation output of one layer of a study's frozen network."""
    units = {
        row["unit_no"]: row
        for row in rows_of(data_dir, "frozen_network")
        if row["layer_no"] == layer_no
    }
    return np.array(
        [
            units[i]["bias"] + np.dot(units[i]["weights"], inputs)
            for i in range(len(units))
        ]
    )


def extract_network_features(
    data_dir: str, rgb: np.ndarray, stats: Sequence[float] = IMAGENET_STATS
) -> np.ndarray:
    """Extract an image's features with the frozen network."""
    pooled = normalize(resize(rgb), stats).reshape(7, 32, 7, 32, 3).mean(axis=(1, 3))
    return np.maximum(
        0, apply_network_layer(data_dir, 1, pooled.transpose(2, 0, 1).ravel())
    )


def auc(targets: np.ndarray, scores: np.ndarray) -> float | None:
    """Compute the ROC AUC by comparing every positive-negative pair."""
    targets = np.asarray(targets)
    scores = np.asarray(scores)
    score_diffs = scores[targets == 1][:, None] - scores[targets == 0]
    return float(np.mean((np.sign(score_diffs) + 1) / 2)) if score_diffs.size else None


def penalized_auc(targets: np.ndarray, scores: np.ndarray) -> float:
    """Compute the AUC after masking soft targets and adding two sentinels, scaled by (n + 2) / n."""
    pairs = [(y, p) if y in (0, 1) else (0, 1) for y, p in zip(targets, scores)] + [
        (0, 1),
        (1, 0),
    ]
    return auc(*zip(*pairs)) * len(pairs) / len(targets)


def macro_auc(targets: np.ndarray, scores: np.ndarray) -> float:
    """Average the penalized AUC over findings. Both inputs have shape (examples, findings)."""
    return np.mean([penalized_auc(*finding) for finding in zip(targets.T, scores.T)])


def cross_entropy(targets: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Compute element-wise binary cross-entropy. Scores must be strictly between 0 and 1."""
    return -(targets * np.log(scores) + (1 - targets) * np.log(1 - scores))


def load_valid_features(data_dir: str) -> dict[str, np.ndarray]:
    """Load a study's finite, 64-dimensional feature vectors, keyed by path."""
    vectors = {
        row["image_path"]: np.array(row["features"] or [], float)
        for row in rows_of(data_dir, "image_features")
    }
    return {
        path: vector
        for path, vector in vectors.items()
        if len(vector) == 64 and np.isfinite(vector).all()
    }


def examples(
    data_dir: str, split: str | None = None, policy: str | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return training inputs (with a trailing 1 for the bias) and targets, optionally filtered to one split."""
    features = load_valid_features(data_dir)
    replacements = {finding: {None: 0, -1: 0.66} for finding in FINDINGS}
    for row in rows_of(data_dir, "label_policies"):
        if row["policy_name"] == policy:
            replacements[row["finding"]] = {
                None: row["blank_value"],
                -1: row["uncertain_value"],
            }
    inputs, targets = [], []
    for row in rows_of(data_dir, "train_manifest"):
        labels = [
            replacements[finding].get(row[finding], row[finding])
            for finding in FINDINGS
        ]
        in_split = split is None or get_patient_split(row["image_path"]) == split
        if (
            in_split
            and row["image_path"] in features
            and all(0 <= label <= 1 for label in labels)
        ):
            inputs.append([*features[row["image_path"]], 1])
            targets.append(labels)
    return np.array(inputs), np.array(targets)


def iter_adam_updates(
    inputs: np.ndarray, targets: np.ndarray, lr: float, decay: float = 0.0
) -> Iterator[np.ndarray]:
    """Yield the weights of a zero-initialized head after each of ten full-batch Adam steps."""
    weights = exp_avg = exp_avg_sq = np.zeros((targets.shape[1], inputs.shape[1]))
    for step in range(1, 11):
        gradient = (
            sigmoid(inputs @ weights.T) - targets
        ).T @ inputs / targets.size + decay * weights
        exp_avg = 0.9 * exp_avg + 0.1 * gradient
        exp_avg_sq = 0.999 * exp_avg_sq + 0.001 * gradient**2
        weights = weights - lr * (exp_avg / (1 - 0.9**step)) / (
            np.sqrt(exp_avg_sq / (1 - 0.999**step)) + 1e-8
        )
        yield weights


def compute_test_metrics(
    data_dir: str, features: dict[str, np.ndarray], finding: str, coefs: Sequence[float]
) -> tuple:
    """Return the test label count, AUC and F1 for one finding. `coefs` holds its weights followed by its bias."""
    manifest = rows_of(data_dir, "test_manifest")
    rows = [
        row
        for row in manifest
        if row["image_path"] in features and row[finding] in (0, 1)
    ]
    targets = np.array([row[finding] for row in rows])
    scores = np.array(
        [sigmoid(np.dot(coefs, [*features[row["image_path"]], 1])) for row in rows]
    )
    f1_denominator = targets.sum() + (scores > 0.5).sum()
    return (
        len(rows),
        auc(targets, scores),
        2 * targets[scores > 0.5].sum() / f1_denominator if f1_denominator else 0.0,
    )
