"""Tests for the NumPy kernels, run without Spark. The corrupt files are synthetic."""

import struct
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from rayfold.kernels import metrics, pixels, png
from rayfold.kernels.arrays import chunk_by_cost, rebatch, to_list_array, to_matrix
from tests import brute_force
from tests.datasets import encode_png, encode_png_chunk

settings.register_profile("kernels", deadline=None, database=None)
settings.load_profile("kernels")

image_dimensions = st.integers(1, 9)
stored_pixels = arrays(
    np.uint8, st.tuples(image_dimensions, image_dimensions, st.sampled_from([1, 3, 4]))
)
rgb_pixels = arrays(np.uint8, st.tuples(image_dimensions, image_dimensions, st.just(3)))
cells = st.lists(
    st.tuples(st.sampled_from([0, 1, 0.66]), st.sampled_from([0, 0.2, 0.5, 0.7, 1])),
    min_size=1,
)


@given(
    st.lists(
        st.tuples(stored_pixels, st.lists(st.integers(0, 4), min_size=1)), max_size=4
    )
)
def test_png_round_trips_with_any_filters(cases):
    cases += [(255 - image, filters[::-1]) for image, filters in cases]
    decoded = png.decode(
        encode_png(image, filters, n_sections=2) for image, filters in cases
    )
    for (image, _), planes in zip(cases, decoded, strict=True):
        np.testing.assert_array_equal(planes.transpose(1, 2, 0), image)


def test_decode_returns_none_for_truncated_or_corrupted_files():
    png_bytes = encode_png(np.arange(24).reshape(2, 4, 3), [4])
    truncated = [png_bytes[:length] for length in range(len(png_bytes))]
    corrupted = [
        png_bytes[:offset] + bytes([png_bytes[offset] ^ 1]) + png_bytes[offset + 1 :]
        for offset in range(len(png_bytes))
    ]
    assert all(image is None for image in png.decode([None, *truncated, *corrupted]))


@pytest.mark.parametrize(
    ("width", "height", "depth", "data"),
    [
        (1, 1, 8, b"\5\0"),
        (2, 2, 8, b"\0\0"),
        (1, 1, 8, bytes(10**7)),
        (0, 1, 8, b"\0"),
        (1, 1, 16, b"\0\0\0"),
    ]
    + [(2**32 - 1, 2**32 - 1, 8, b"\0")],
    ids=[
        "unknown filter",
        "too little data",
        "too much data",
        "no width",
        "16 bits",
        "absurd size",
    ],
)
def test_decode_returns_none_for_unreadable_file_with_valid_checksums(
    width, height, depth, data
):
    header = encode_png_chunk(
        b"IHDR", struct.pack(">IIBBBBB", width, height, depth, 0, 0, 0, 0)
    )
    png_bytes = (
        b"\x89PNG\r\n\x1a\n"
        + header
        + encode_png_chunk(b"IDAT", zlib.compress(data))
        + encode_png_chunk(b"IEND", b"")
    )
    assert list(png.decode([png_bytes])) == [None]


def test_decode_preserves_order_across_chunks(monkeypatch):
    monkeypatch.setattr(png, "_BYTES_PER_CHUNK", 20)
    files = [
        encode_png(np.full((1 + level % 3, 2, 1), level)) if level % 4 else b""
        for level in range(30)
    ]
    levels = [None if image is None else image.max() for image in png.decode(files)]
    assert levels == [level if level % 4 else None for level in range(30)]


@given(rgb_pixels, st.integers(1, 12))
def test_resize_matches_reference_triangle_filter(rgb, size):
    resized = pixels.to_hwc_rgb(pixels.resize(rgb.transpose(2, 0, 1), size))
    np.testing.assert_allclose(resized, brute_force.resize(rgb, size), atol=0.501)


@given(
    rgb_pixels,
    st.lists(st.floats(0.8, 1.2), min_size=3, max_size=3),
    st.floats(-0.2, 0.2),
    st.permutations("bcsh"),
)
def test_jitter_matches_reference(rgb, factors, hue, order):
    jittered = pixels.to_hwc_rgb(
        pixels.jitter(rgb.transpose(2, 0, 1), [*factors, hue], "".join(order))
    )
    np.testing.assert_allclose(
        jittered, brute_force.jitter(rgb, [*factors, hue], order), atol=0.51
    )


@given(cells)
def test_tally_and_penalized_auc_match_pairwise_reference(pairs):
    targets, scores = np.array(pairs, float).T
    counts = metrics.tally(targets, scores)
    n_pairs = counts["n_positive"] * counts["n_negative"]
    assert counts["wins"] == pytest.approx(
        (brute_force.auc(targets, scores) or 0) * n_pairs
    )
    assert metrics.penalized_auc(counts) == pytest.approx(
        brute_force.penalized_auc(targets, scores)
    )


def test_extreme_logits_give_valid_probabilities_and_finite_loss():
    scores = metrics.sigmoid(np.array([-1e300, 1e300]))
    assert scores.tolist() == [0, 1]
    assert metrics.cross_entropy(np.array([1, 1]), scores).tolist() == [100, 0]


@given(st.lists(st.integers(0, 9)), st.integers(1, 7))
def test_rebatch_preserves_rows_and_order(sizes, n_rows):
    values = iter(range(sum(sizes)))
    batches = [
        pa.record_batch(
            {"x": pa.array([next(values) for _ in range(size)], pa.int64())}
        )
        for size in sizes
    ]
    expected = list(chunk_by_cost(range(sum(sizes)), lambda _: 1, n_rows))
    assert [batch["x"].to_pylist() for batch in rebatch(batches, n_rows)] == expected


def test_to_matrix_handles_sliced_list_array():
    matrix = np.arange(12.0).reshape(4, 3)
    np.testing.assert_array_equal(
        to_matrix(to_list_array(matrix).slice(1, 2)), matrix[1:3]
    )
