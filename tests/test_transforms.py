"""Tests for preprocessing, augmentation and frozen-model inference against unrounded reference implementations."""

from functools import partial
from itertools import permutations

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import array, col, lit, transform

from rayfold.functions import draws
from rayfold.kernels import pixels
from rayfold.operators import inference, transforms
from rayfold.plans.images import extend_feature_table
from rayfold.queries import images
from rayfold.schema import FINDINGS
from rayfold.sources.features import read_features
from rayfold.sources.images import read_image_table
from rayfold.sources.tables import read_table
from tests import brute_force
from tests.brute_force import load_rgb_images
from tests.datasets import encode_png, timestamp_at, write_tables
from tests.helpers import assert_same_rows, collect_by_path, get_physical_plan

# Pixel values are rounded once, so the error is at most 0.5, plus a margin for float32 arithmetic.
ROUNDING_TOLERANCE = 0.51


def _pair_with_source_images(df, data_dir, path_prefix=""):
    """Pair each result row with its source RGB image, asserting that both sides have the same paths."""
    rows = collect_by_path(df)
    source_images = load_rgb_images(data_dir, path_prefix)
    assert rows.keys() == source_images.keys()
    return [(row, source_images[path]) for path, row in rows.items()]


def _to_pixel_array(row):
    return np.frombuffer(row["pixels"], np.uint8).reshape(
        row["height"], row["width"], 3
    )


def _assert_image_summary(row, expected, tolerance=ROUNDING_TOLERANCE):
    np.testing.assert_allclose(
        row["diagonal"], brute_force.diagonal(expected), atol=tolerance
    )
    np.testing.assert_allclose(
        [row["mean_r"], row["mean_g"], row["mean_b"]],
        expected.mean((0, 1)),
        atol=tolerance,
    )


def _crop_and_resize(rgb, top, left, height, width):
    return brute_force.resize(rgb[top : top + height, left : left + width])


def test_to_rgb(spark, data_dir):
    for row, rgb in _pair_with_source_images(images.to_rgb(spark, data_dir), data_dir):
        np.testing.assert_array_equal(_to_pixel_array(row), rgb)


def test_resize_images(spark, data_dir):
    for row, rgb in _pair_with_source_images(
        images.resize_images(spark, data_dir), data_dir
    ):
        assert (row["source_height"], row["source_width"]) == rgb.shape[:2]
        is_exact = rgb.shape[:2] == (224, 224) or rgb.min() == rgb.max()
        _assert_image_summary(
            row, brute_force.resize(rgb), 1e-9 if is_exact else ROUNDING_TOLERANCE
        )


def test_random_flip(spark, data_dir):
    flipped_df = images.random_flip(spark, data_dir)
    assert flipped_df.count() == 2 * len(load_rgb_images(data_dir))
    for epoch_no in (0, 1):
        for row, rgb in _pair_with_source_images(
            flipped_df.filter(col("epoch_no") == epoch_no), data_dir
        ):
            np.testing.assert_array_equal(
                _to_pixel_array(row), rgb[:, ::-1] if row["flipped"] else rgb
            )


def test_color_jitter(spark, data_dir):
    for row, rgb in _pair_with_source_images(
        images.color_jitter(spark, data_dir), data_dir
    ):
        factors = [
            row[name] for name in ("brightness", "contrast", "saturation", "hue")
        ]
        np.testing.assert_allclose(
            _to_pixel_array(row),
            brute_force.jitter(rgb, factors, row["step_order"]),
            atol=ROUNDING_TOLERANCE,
        )
        assert (
            np.ptp(rgb, axis=2).any() or not np.ptp(_to_pixel_array(row), axis=2).any()
        )


def test_random_resized_crop(spark, data_dir):
    for row, rgb in _pair_with_source_images(
        images.random_resized_crop(spark, data_dir), data_dir
    ):
        crop_box = [row[f"crop_{name}"] for name in ("top", "left", "height", "width")]
        _assert_image_summary(row, _crop_and_resize(brute_force.resize(rgb), *crop_box))


def test_normalize_images(spark, data_dir):
    for row, rgb in _pair_with_source_images(
        images.normalize_images(spark, data_dir), data_dir
    ):
        assert (row["height"], row["width"]) == rgb.shape[:2]
        np.testing.assert_allclose(
            row["tensor"],
            brute_force.normalize(rgb).transpose(2, 0, 1).ravel(),
            rtol=1e-6,
        )


def test_to_tensor_scales_to_unit_range(spark, awkward_dir):
    for row, rgb in _pair_with_source_images(
        transforms.to_tensor(read_image_table(spark, awkward_dir)), awkward_dir
    ):
        np.testing.assert_allclose(
            row["tensor"], rgb.transpose(2, 0, 1).ravel() / 255, rtol=1e-6
        )
        assert 0 <= min(row["tensor"]) <= max(row["tensor"]) <= 1


def test_map_images(spark, data_dir):
    for row, rgb in _pair_with_source_images(
        images.map_images(spark, data_dir), data_dir
    ):
        np.testing.assert_array_equal(
            _to_pixel_array(row), 255 - rgb[::-1].swapaxes(0, 1)
        )


def test_map_images_empty_chain_is_noop_and_error_names_invalid_transform(
    spark, awkward_dir
):
    files_df = read_image_table(spark, awkward_dir)
    assert_same_rows(transforms.map_images(files_df, []), transforms.to_rgb(files_df))
    with pytest.raises(PythonException, match="sqrt.* gave float16"):
        transforms.map_images(files_df, [np.sqrt]).collect()


def test_transforms_can_be_chained(spark, awkward_dir):
    files_df = read_image_table(spark, awkward_dir)
    resized_df = transforms.resize(images.read_images(spark, awkward_dir), size=10)
    flipped_twice_df = transforms.random_flip(transforms.random_flip(resized_df))
    assert_same_rows(
        transforms.to_rgb(flipped_twice_df),
        transforms.to_rgb(transforms.resize(files_df, size=10)),
    )


def test_preprocess_eval(spark, data_dir):
    channel_stats = np.array(
        brute_force.compute_channel_stats(
            load_rgb_images(data_dir, "xray/train/").values()
        )
    )
    for row, rgb in _pair_with_source_images(
        images.preprocess_eval(spark, data_dir), data_dir
    ):
        assert (row["source_height"], row["source_width"]) == rgb.shape[:2]
        expected = brute_force.normalize(brute_force.resize(rgb), channel_stats)
        _assert_image_summary(
            row, expected, ROUNDING_TOLERANCE / 255 / channel_stats[3:].min()
        )


def test_preprocess_eval_returns_full_tensors_at_custom_size(spark, awkward_dir):
    tensors_df = transforms.preprocess_eval(
        read_image_table(spark, awkward_dir), size=16
    )
    for row, rgb in _pair_with_source_images(tensors_df, awkward_dir):
        expected = brute_force.normalize(brute_force.resize(rgb, 16)).transpose(2, 0, 1)
        np.testing.assert_allclose(
            row["tensor"], expected.ravel(), atol=ROUNDING_TOLERANCE / 255 / 0.224
        )


@pytest.mark.parametrize("path", ["xray/train/flat.png", "xray/test/flat.png"])
def test_preprocess_eval_requires_positive_stddev(spark, tmp_path, path):
    input_dir = write_tables(
        tmp_path,
        {"image_files": [(path, timestamp_at(0), encode_png(np.full((3, 3, 1), 9)))]},
    )
    with pytest.raises(ValueError, match="positive deviations"):
        images.preprocess_eval(spark, input_dir)


def test_preprocess_train(spark, data_dir):
    channel_stats = np.array(
        brute_force.compute_channel_stats(
            load_rgb_images(data_dir, "xray/train/").values()
        )
    )
    for row, rgb in _pair_with_source_images(
        images.preprocess_train(spark, data_dir), data_dir, "xray/train/"
    ):
        assert {
            row[name] is not None for name in ("jitter", "step_order", "crop_box")
        } == {row["augmented"]}
        expected = brute_force.resize(rgb)[:, :: -1 if row["flipped"] else 1]
        if row["augmented"]:
            expected = _crop_and_resize(
                brute_force.jitter(expected, row["jitter"], row["step_order"]),
                *row["crop_box"],
            )
        expected = brute_force.diagonal(brute_force.normalize(expected, channel_stats))
        np.testing.assert_allclose(
            row["diagonal"],
            expected,
            atol=ROUNDING_TOLERANCE / 255 / channel_stats[3:].min(),
        )


def test_augmentation_depends_on_epoch_not_partitioning(spark, awkward_dir):
    files_df = read_image_table(spark, awkward_dir)
    preprocess = partial(transforms.preprocess_train, size=12)
    assert collect_by_path(
        preprocess(files_df.repartition(3), epoch_no=4)
    ) == collect_by_path(preprocess(files_df, epoch_no=4))
    assert collect_by_path(preprocess(files_df, epoch_no=5)) != collect_by_path(
        preprocess(files_df, epoch_no=4)
    )


def test_augmentation_params_are_uniform_and_independent(spark):
    key, n = draws.make_image_key(0), 20_000
    paths_df = spark.range(n).selectExpr("'xray/train/patient' || id AS image_path")
    flags = array(
        draws.sample_flip(key),
        draws.sample_flip(draws.make_image_key(1)),
        draws.sample_augment_flag(key),
    )
    rows = paths_df.select(
        flags,
        draws.sample_jitter(key),
        draws.sample_jitter_order(key),
        draws.sample_crop_box(key),
    ).collect()
    flags, jitter, orders, boxes = (np.array(column) for column in zip(*rows))

    np.testing.assert_allclose(flags.mean(axis=0), 0.5, atol=2.5 / n**0.5)
    np.testing.assert_allclose(
        np.corrcoef(np.hstack([flags, jitter]).T), np.eye(7), atol=5 / n**0.5
    )
    quantiles = np.quantile(jitter - [1, 1, 1, 0], [0, 0.25, 1], axis=0)
    np.testing.assert_allclose(quantiles.T, [[-0.2, -0.1, 0.2]] * 4, atol=0.006)
    assert set(orders) == {"".join(order) for order in permutations("bcsh")}
    assert boxes.min() == 0 and (boxes[:, :2] + boxes[:, 2:]).max() == 224
    assert 0.84 <= (boxes[:, 2] * boxes[:, 3]).min() / 224**2 < 0.86
    np.testing.assert_allclose(
        (2 * boxes[:, :2] + boxes[:, 2:]).mean(axis=0), 224, atol=0.5
    )


def test_augmentation_params_hash_path_once_per_epoch(spark):
    paths_df = spark.createDataFrame([("a.png",)], "image_path string")
    epoch_params = transform(
        lit([0, 1]),
        lambda epoch_no: draws.sample_augmentation_params(
            draws.make_image_key(epoch_no, 918273645)
        ),
    )
    assert (
        get_physical_plan(paths_df.select(epoch_params.alias("draws"))).count(
            "xxhash64(918273645"
        )
        == 1
    )


def test_extract_views_deduplicates_model_inputs_across_epochs(spark):
    rgb = np.random.default_rng(0).integers(0, 256, (5, 6, 3), np.uint8)
    files_df = spark.createDataFrame(
        [(f"{i}.png", encode_png(rgb)) for i in range(30)], ["image_path", "file_bytes"]
    )
    epoch_params = transform(
        lit(list(range(10))),
        lambda epoch_no: draws.sample_augmentation_params(
            draws.make_image_key(epoch_no)
        ),
    )
    n_model_inputs = spark.sparkContext.accumulator(0)

    def extract_top_left_pixels(batch):
        n_model_inputs.add(len(batch))
        features = np.array([image[:, 0, 0] for image in batch])
        np.testing.assert_array_equal(batch[-1:][0][:, 0, 0], features[-1])
        return features

    rows = collect_by_path(
        inference.extract_views(
            files_df.coalesce(1).withColumn("draws", epoch_params),
            extract_top_left_pixels,
            col("draws"),
        )
    )
    for row in rows.values():
        views = (
            pixels.Augmenter(rgb.transpose(2, 0, 1), 224).view(params)
            for params in row["draws"]
        )
        assert row["views"] == [view[:, 0, 0].tolist() for view in views]
    assert (
        n_model_inputs.value
        == sum(len(set(map(repr, row["draws"]))) for row in rows.values())
        < 300
    )


def test_extract_features(spark, data_dir):
    for row, rgb in _pair_with_source_images(
        images.extract_features(spark, data_dir), data_dir
    ):
        np.testing.assert_allclose(
            row["features"],
            brute_force.extract_network_features(data_dir, rgb),
            atol=1e-4,
        )


def test_batch_inference(spark, data_dir):
    predictions = {
        (row.image_path, row.finding): row
        for row in images.batch_inference(spark, data_dir).collect()
    }
    for path, rgb in load_rgb_images(data_dir).items():
        logits = brute_force.apply_network_layer(
            data_dir, 2, brute_force.extract_network_features(data_dir, rgb)
        )
        rows = [predictions.pop((path, finding)) for finding in FINDINGS]
        np.testing.assert_allclose(
            [row.score for row in rows], brute_force.sigmoid(logits), atol=1e-4
        )
        assert all(row.prediction == (row.score > 0.5) for row in rows)
    assert not predictions


def test_batch_inference_is_independent_of_partitioning(spark, awkward_dir):
    network = inference.BlockNetwork.from_table(
        read_table(spark, awkward_dir, "frozen_network")
    )
    files_df = read_table(spark, awkward_dir, "image_files")
    baseline_rows = collect_by_path(inference.batch_inference(files_df, network.scores))
    repartitioned_rows = collect_by_path(
        inference.batch_inference(files_df.repartition(23), network.scores)
    )
    assert baseline_rows == repartitioned_rows


def test_custom_model_receives_normalized_tensors(spark, awkward_dir):
    def load_model():
        return lambda tensors: tensors[:, 1, 0, :]

    files_df = read_image_table(spark, awkward_dir)
    scored_df = inference.batch_inference(
        files_df, inference.TensorModel(load_model, size=14)
    ).filter("status = 'scored'")
    for row, rgb in _pair_with_source_images(scored_df, awkward_dir):
        expected = brute_force.normalize(brute_force.resize(rgb, 14))
        np.testing.assert_allclose(row["scores"], expected[0, :, 1], atol=0.01)
    with pytest.raises(PythonException, match="scores of shape"):
        inference.batch_inference(
            files_df, inference.TensorModel(load_model, size=5)
        ).collect()


def test_feature_extraction_resumes_after_failure(spark, awkward_dir, tmp_path):
    files_df = read_table(spark, awkward_dir, "image_files")
    features_dir = f"{tmp_path}/features"
    files_df.repartition(4).write.parquet(f"{tmp_path}/my data/image_files.parquet")
    images_df = read_image_table(spark, f"{tmp_path}/my data")

    def fail_after_first_commit(batch):
        return (
            1 / 0
            if (tmp_path / "features/_committed").exists()
            else np.ones((len(batch), 1))
        )

    with pytest.raises(PythonException):
        extend_feature_table(
            images_df,
            fail_after_first_commit,
            features_dir,
            images_per_part=files_df.count() // 3,
        )
    committed_rows = collect_by_path(read_features(spark, features_dir))
    assert 0 < len(committed_rows) < len(load_rgb_images(awkward_dir))
    extend_feature_table(
        images_df, lambda batch: np.full((len(batch), 1), 2), features_dir
    )

    for row, _ in _pair_with_source_images(
        read_features(spark, features_dir), awkward_dir
    ):
        assert row["features"] == [1 if row["image_path"] in committed_rows else 2]
    unreadable_paths = (
        collect_by_path(files_df).keys() - load_rgb_images(awkward_dir).keys()
    )
    assert (
        collect_by_path(spark.read.parquet(f"{features_dir}/*/quarantine")).keys()
        == unreadable_paths
    )
