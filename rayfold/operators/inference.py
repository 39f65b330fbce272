"""Run a frozen model over an image table, decoding files and producing one vector per image in a single pass."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, lru_cache
from itertools import batched

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, posexplode, transform

from rayfold.defaults import IMAGE_SIZE
from rayfold.functions.labels import finding_name
from rayfold.functions.scores import threshold_scores
from rayfold.kernels import pixels
from rayfold.kernels.layers import affine
from rayfold.kernels.metrics import sigmoid
from rayfold.operators.pictures import map_image_batches, select_image_columns
from rayfold.operators.statistics import PRETRAINED_STATS, ChannelStats
from rayfold.runtime import collect_bounded, create_local_df
from rayfold.schema import N_FINDINGS

# Maps a sequence of images of any size to a matrix with one row per image.
FrozenModel = Callable[[Sequence[np.ndarray]], np.ndarray]

# Builds a feature extractor from input normalization statistics.
Backbone = Callable[[ChannelStats], FrozenModel]

MAX_NETWORK_UNITS = 10_000

_VIEWS_PER_CALL = 64


def build_input_tensor(
    images: Iterable[np.ndarray], stats: ChannelStats, size: int
) -> np.ndarray:
    """Resize and normalize images into an NCHW float tensor. Runs on executors."""
    return np.stack(
        [
            pixels.to_tensor(pixels.resize(image, size), stats.means, stats.stds)
            for image in images
        ]
    )


@dataclass
class TensorModel:
    """Adapter that exposes a user-supplied network, such as an ONNX or PyTorch model, as a `FrozenModel`.

    `load` is called once per task and returns a function that accepts a normalized NCHW float tensor.
    """

    load: Callable[[], Callable[[np.ndarray], np.ndarray]]
    stats: ChannelStats = PRETRAINED_STATS
    size: int = IMAGE_SIZE

    @cached_property
    def _predict(self) -> Callable[[np.ndarray], np.ndarray]:
        return self.load()

    def __call__(self, images: Sequence[np.ndarray]) -> np.ndarray:
        return self._predict(build_input_tensor(images, self.stats, self.size))


@lru_cache(maxsize=1024)
def _pooling_weights(length: int, n_blocks: int) -> np.ndarray:
    return (
        pixels.resize_weights(length, IMAGE_SIZE)
        .reshape(n_blocks, -1, length)
        .mean(axis=1)
    )


@dataclass(frozen=True)
class BlockNetwork:
    """Network stored in a `frozen_network` table: average pooling, a ReLU layer and a sigmoid layer.

    `features` and `scores` each satisfy `FrozenModel`. Resizing and average pooling are linear, so they are fused
    into one small matrix per axis and the resized image is never materialized.
    """

    hidden: np.ndarray
    output: np.ndarray
    stats: ChannelStats = PRETRAINED_STATS
    n_blocks: int = 7

    @classmethod
    def from_table(cls, network_df: DataFrame) -> "BlockNetwork":
        """Load the weights and biases of both layers, ordered by `unit_no`."""
        units = sorted(
            collect_bounded(network_df, MAX_NETWORK_UNITS, "the frozen network"),
            key=lambda row: row.unit_no,
        )
        hidden, output = (
            np.array([[*row.weights, row.bias] for row in units if row.layer_no == n])
            for n in (1, 2)
        )
        if hidden.shape[1:] != (3 * cls.n_blocks**2 + 1,) or output.shape != (
            N_FINDINGS,
            len(hidden) + 1,
        ):
            raise ValueError(
                f"the frozen network's layers do not fit together: {hidden.shape}, {output.shape}"
            )
        return cls(hidden, output)

    def backbone(self, stats: ChannelStats) -> FrozenModel:
        """Return a `features` extractor that normalizes its input with `stats`."""
        return replace(self, stats=stats).features

    def features(self, images: Sequence[np.ndarray]) -> np.ndarray:
        """Return the hidden layer activations for each image."""
        pooled = np.empty((len(images), 3, self.n_blocks, self.n_blocks))
        for pooled_image, image in zip(pooled, images):
            row_weights, col_weights = (
                _pooling_weights(length, self.n_blocks) for length in image.shape[1:]
            )
            pooled_image[:] = (
                row_weights @ image.astype(np.float32, copy=False) @ col_weights.T
            )
        means, stds = (
            np.array(values)[:, None, None]
            for values in (self.stats.means, self.stats.stds)
        )
        return np.maximum(
            affine(
                self.hidden, ((pooled / 255 - means) / stds).reshape(len(images), -1)
            ),
            0,
        )

    def scores(self, images: Sequence[np.ndarray]) -> np.ndarray:
        """Return the probability of each finding for each image."""
        return sigmoid(affine(self.output, self.features(images)))


def extract_features(images_df: DataFrame, model: FrozenModel) -> DataFrame:
    """Compute `features` for each file; they are null if the file is not `readable`."""

    def extract_batch(images: Sequence[np.ndarray]) -> Iterable[tuple]:
        return [(vector,) for vector in np.asarray(model(images), np.float32)]

    features_df = map_image_batches(
        select_image_columns(images_df), extract_batch, "features array<float>"
    )
    return features_df.select("image_path", "features", "readable")


def fingerprint_model(spark: SparkSession, model: FrozenModel) -> list[float]:
    """Return the model's output on a fixed test image, used to distinguish it from other models."""
    pattern = bytes(i * i % 251 for i in range(8 * 8 * 3))
    image_df = create_local_df(
        spark,
        [("", 8, 8, pattern)],
        "image_path string, height int, width int, pixels binary",
    )
    return extract_features(image_df, model).first().features


def batch_inference(images_df: DataFrame, model: FrozenModel) -> DataFrame:
    """Return each file's `status` (`scored` or `unreadable`) and its per-finding `scores` and `predictions`."""

    def score_batch(images: Sequence[np.ndarray]) -> Iterable[tuple]:
        scores = np.asarray(model(images), np.float64)
        if scores.shape != (len(images), N_FINDINGS):
            raise ValueError(
                f"the model gave scores of shape {scores.shape} for {len(images)} images"
            )
        return [(vector,) for vector in scores]

    return map_image_batches(
        select_image_columns(images_df), score_batch, "scores array<double>"
    ).select(
        "image_path",
        expr("IF(readable, 'scored', 'unreadable') AS status"),
        "scores",
        transform("scores", threshold_scores).alias("predictions"),
    )


def scores_to_long(scored_df: DataFrame, *keys: str) -> DataFrame:
    """Explode scores into one row per input row and finding, with its `score` and `prediction`."""
    long_df = scored_df.select(*keys, posexplode("scores").alias("finding_no", "score"))
    return long_df.select(
        *keys,
        finding_name(),
        "score",
        threshold_scores(col("score")).alias("prediction"),
    )


def extract_views(
    df: DataFrame, model: FrozenModel, augmentations: Column
) -> DataFrame:
    """Replace each row's image with `views`: one feature vector per set of parameters in `augmentations`.

    A null entry means no augmentation. Each file is decoded once for all epochs. Epochs that use the unmodified
    image share one forward pass, as do epochs that only flip it.
    """

    def extract_batch(
        images: Sequence[np.ndarray], param_lists: Sequence[list]
    ) -> list[tuple]:
        view_specs, index_lists = [], []
        for image, param_list in zip(images, param_lists):
            cache_keys = list(map(_view_cache_key, param_list, range(len(param_list))))
            params_by_key = dict(zip(cache_keys, param_list))
            index_by_key = {
                key: index for index, key in enumerate(params_by_key, len(view_specs))
            }
            view_specs.extend((image, params) for params in params_by_key.values())
            index_lists.append([index_by_key[key] for key in cache_keys])
        features = [
            row
            for batch in batched(view_specs, _VIEWS_PER_CALL)
            for row in np.float32(model(_LazyViews(batch)))
        ]
        return [([features[index] for index in indices],) for indices in index_lists]

    input_df = df.withColumn("_draws", augmentations)
    return map_image_batches(
        input_df, extract_batch, "views array<array<float>>", using=["_draws"]
    ).drop("_draws")


def _view_cache_key(drawn: Mapping | None, view_no: int) -> int | str:
    if drawn and drawn["augmented"]:
        return view_no
    return "mirrored" if drawn and drawn["flipped"] else "plain"


@dataclass(frozen=True)
class _LazyViews(Sequence):
    """Sequence of augmented images, computed on access so each is still in the CPU cache when the model reads it."""

    wanted: Sequence[tuple[np.ndarray, Mapping | None]]

    def __len__(self) -> int:
        return len(self.wanted)

    def __getitem__(self, place: int | slice) -> "np.ndarray | _Views":
        if isinstance(place, slice):
            return _LazyViews(self.wanted[place])
        image, params = self.wanted[place]
        return pixels.Augmenter(image, IMAGE_SIZE).view(params)

    def __iter__(self) -> Iterator[np.ndarray]:
        augmenter = None
        for image, params in self.wanted:
            if augmenter is None or augmenter.picture is not image:
                augmenter = pixels.Augmenter(image, IMAGE_SIZE)
            yield augmenter.view(params)
