"""Preprocessing and augmentation of image tables.

Each operator returns one row per readable image and can be chained after any operator that outputs RGB pixels.
Random parameters are sampled in the JVM as columns and returned with the result. All pixel operations in a
chain run in a single Arrow pass with no shuffle.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit, posexplode

from rayfold.defaults import IMAGE_SIZE, SEED
from rayfold.functions import draws
from rayfold.kernels import pixels
from rayfold.operators.pictures import map_image_rows, select_image_columns
from rayfold.operators.statistics import PRETRAINED_STATS, IDENTITY_STATS, ChannelStats

# A user-defined transform that takes and returns a (height, width, channel) uint8 RGB array. The size may change.
Transform = Callable[[np.ndarray], np.ndarray]

_SOURCE_SIZE_COLUMNS = ("source_height", "source_width")


class OutputFormat(NamedTuple):
    """The output schema for a processed image, and the function that converts the image to column values."""

    columns: str
    render: Callable[[np.ndarray], tuple]

    @property
    def names(self) -> list[str]:
        """The output column names."""
        return [column.split()[0] for column in self.columns.split(",")]


def _digest(values: np.ndarray, dtype: type) -> tuple:
    repeats = 3 // len(values)
    means = (
        values.sum(axis=1, dtype=np.float32).sum(axis=1, dtype=np.float64)
        / values[0].size
    ).tolist()
    return *means * repeats, np.tile(
        values.diagonal(axis1=1, axis2=2).astype(dtype).ravel(), repeats
    )


RGB_PIXELS = OutputFormat(
    "height int, width int, pixels binary",
    lambda image: (*image.shape[1:], pixels.to_hwc_rgb(image).tobytes()),
)

# A digest holds each channel's mean and main diagonal: enough to inspect or compare images, at 2% of their size.
PIXEL_DIGEST = OutputFormat(
    "mean_r double, mean_g double, mean_b double, diagonal array<int>",
    lambda image: _digest(pixels.round_to_uint8(image), np.int32),
)


def tensor_output(stats: ChannelStats = PRETRAINED_STATS) -> OutputFormat:
    """Return the output format for a flattened, channel-first float `tensor` normalized with `stats`."""
    return OutputFormat(
        "height int, width int, tensor array<float>",
        lambda image: (
            *image.shape[1:],
            pixels.to_tensor(image, stats.means, stats.stds).ravel(),
        ),
    )


def tensor_digest_output(stats: ChannelStats = PRETRAINED_STATS) -> OutputFormat:
    """Return the output format for a digest of the tensor produced by `tensor_output`."""
    return OutputFormat(
        "mean_r double, mean_g double, mean_b double, diagonal array<float>",
        lambda image: _digest(
            pixels.to_tensor(image, stats.means, stats.stds), np.float32
        ),
    )


def _apply_transform(
    images: DataFrame,
    transform: Callable[..., np.ndarray],
    output: OutputFormat,
    *arg_columns: str,
) -> DataFrame:
    def process_image(image: np.ndarray, *args: object) -> tuple:
        return output.render(transform(image, *args))

    return (
        map_image_rows(images, process_image, output.columns, using=arg_columns)
        .filter("readable")
        .drop("readable")
    )


def to_rgb(images: DataFrame, output: OutputFormat = RGB_PIXELS) -> DataFrame:
    """Convert each image to RGB, replicating grayscale across channels and dropping alpha without blending."""
    return _apply_transform(
        select_image_columns(images), lambda image: image, output
    ).drop(*_SOURCE_SIZE_COLUMNS)


def normalize(
    images: DataFrame, stats: ChannelStats | None = PRETRAINED_STATS
) -> DataFrame:
    """Convert each image to a normalized tensor without resizing. If `stats` is None, only scale to [0, 1]."""
    return to_rgb(images, tensor_output(stats or IDENTITY_STATS))


def to_tensor(images: DataFrame) -> DataFrame:
    """Convert each image to a channel-first tensor of values in [0, 1] without resizing."""
    return normalize(images, None)


def resize(
    images: DataFrame, size: int = IMAGE_SIZE, output: OutputFormat = RGB_PIXELS
) -> DataFrame:
    """Resize each image to a square with bilinear interpolation, and include its original dimensions as columns."""
    return _apply_transform(
        select_image_columns(images), lambda image: pixels.resize(image, size), output
    )


def map_images(
    images: DataFrame,
    transforms: Sequence[Transform],
    output: OutputFormat = RGB_PIXELS,
) -> DataFrame:
    """Apply user-defined transforms to each image, in order."""

    def apply_transforms(image: np.ndarray) -> np.ndarray:
        rgb = pixels.to_hwc_rgb(image)
        for transform in transforms:
            rgb = transform(rgb)
            if rgb.dtype != np.uint8 or rgb.shape[2:] != (3,):
                raise ValueError(
                    f"{transform!r} gave {rgb.dtype} {rgb.shape}, not (height, width, 3) bytes"
                )
        return rgb.transpose(2, 0, 1)

    return _apply_transform(
        select_image_columns(images), apply_transforms, output
    ).drop(*_SOURCE_SIZE_COLUMNS)


def random_flip(
    images: DataFrame,
    epochs: Sequence[int] = (0,),
    seed: int = SEED,
    output: OutputFormat = RGB_PIXELS,
) -> DataFrame:
    """Return one row per image and epoch, flipped horizontally where `flipped` is true. Each file is decoded once."""

    def render_views(image: np.ndarray, flips: list[bool]) -> tuple[list[tuple]]:
        return (
            [
                (flip, *output.render(pixels.flip_horizontal(image) if flip else image))
                for flip in flips
            ],
        )

    epoch_nos = lit(list(epochs)).cast("array<int>")
    flips = F.transform(
        epoch_nos,
        lambda epoch_no: draws.sample_flip(draws.make_image_key(epoch_no, seed)),
    )
    schema = f"views array<struct<flipped boolean, {output.columns}>>"
    return (
        map_image_rows(
            select_image_columns(images).withColumn("flips", flips),
            render_views,
            schema,
            using=["flips"],
        )
        .select("image_path", posexplode("views").alias("place", "view"))
        .select("image_path", get(epoch_nos, "place").alias("epoch_no"), "view.*")
    )


def color_jitter(
    images: DataFrame,
    epoch_no: int = 0,
    seed: int = SEED,
    output: OutputFormat = RGB_PIXELS,
) -> DataFrame:
    """Randomly adjust each image's brightness, contrast, saturation and hue, in a random order."""
    key = draws.make_image_key(epoch_no, seed)
    images_with_params = select_image_columns(images).withColumns(
        {
            "jitter": draws.sample_jitter(key),
            "step_order": draws.sample_jitter_order(key),
        }
    )
    jitter_exprs = (
        f"jitter[{index}] AS {name}" for index, name in enumerate(draws.JITTER_NAMES)
    )
    return _apply_transform(
        images_with_params, pixels.jitter, output, "jitter", "step_order"
    ).selectExpr("image_path", *jitter_exprs, "step_order", *output.names)


def random_resized_crop(
    images: DataFrame,
    epoch_no: int = 0,
    seed: int = SEED,
    size: int = IMAGE_SIZE,
    output: OutputFormat = RGB_PIXELS,
) -> DataFrame:
    """Resize each image, take a random crop covering most of it, and resize the crop back to `size`."""

    def crop_and_resize(image: np.ndarray, box: list[int]) -> np.ndarray:
        return pixels.resize(pixels.crop(pixels.resize(image, size), box), size)

    images_with_params = select_image_columns(images).withColumn(
        "box", draws.sample_crop_box(draws.make_image_key(epoch_no, seed), size)
    )
    crop_exprs = (
        f"box[{index}] AS crop_{name}"
        for index, name in enumerate(("top", "left", "height", "width"))
    )
    return _apply_transform(
        images_with_params, crop_and_resize, output, "box"
    ).selectExpr("image_path", *crop_exprs, *output.names)


def random_apply(
    images: DataFrame,
    epoch_no: int = 0,
    seed: int = SEED,
    size: int = IMAGE_SIZE,
    output: OutputFormat = RGB_PIXELS,
) -> DataFrame:
    """Augment images for one epoch and return them with the sampled parameters.

    Each image is resized, flipped with probability 0.5 and, independently, jittered and cropped with probability 0.5.
    """

    def augment(image: np.ndarray, params: dict) -> np.ndarray:
        return pixels.resize(pixels.Augmenter(image, size).view(params), size)

    images_with_params = select_image_columns(images).withColumn(
        "draws",
        draws.sample_augmentation_params(draws.make_image_key(epoch_no, seed), size),
    )
    return _apply_transform(images_with_params, augment, output, "draws").select(
        "image_path", "draws.*", *output.names
    )


def preprocess_eval(
    images: DataFrame,
    stats: ChannelStats = PRETRAINED_STATS,
    size: int = IMAGE_SIZE,
    *,
    digest: bool = False,
) -> DataFrame:
    """Resize and normalize images for validation and testing, returning model input tensors or their digests."""
    return resize(
        images, size, tensor_digest_output(stats) if digest else tensor_output(stats)
    )


def preprocess_train(
    images: DataFrame,
    stats: ChannelStats = PRETRAINED_STATS,
    epoch_no: int = 0,
    seed: int = SEED,
    size: int = IMAGE_SIZE,
    *,
    digest: bool = False,
) -> DataFrame:
    """Augment and normalize images for one training epoch, returning model input tensors or their digests."""
    return random_apply(
        images,
        epoch_no,
        seed,
        size,
        tensor_digest_output(stats) if digest else tensor_output(stats),
    )
