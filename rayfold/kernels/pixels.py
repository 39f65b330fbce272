"""Pixel-level transforms on a single image.

Images are (channel, height, width) arrays with values from 0 to 255. Grayscale images stay single-channel
until output, which saves two thirds of the work on X-rays. Values are not rounded between steps, so a
chain of transforms incurs rounding error only once.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np

# RGB weights for grayscale conversion (ITU-R BT.601).
_LUMA_WEIGHTS = np.array([0.299, 0.587, 0.114], np.float32)

# Positions of red, green and blue on the hue circle, in units of 60 degrees.
_HUE_PEAKS = (0, 2, 4)

# Single-letter codes for the color jitter steps: brightness, contrast, saturation and hue.
JITTER_STEPS = "bcsh"


def round_to_uint8(picture: np.ndarray) -> np.ndarray:
    """Round pixel values to the nearest uint8."""
    return picture if picture.dtype == np.uint8 else (picture + 0.5).astype(np.uint8)


def to_hwc_rgb(picture: np.ndarray) -> np.ndarray:
    """Convert the image to a (height, width, channel) uint8 RGB array."""
    pixels = round_to_uint8(picture)
    return np.stack(list(pixels) * (3 // len(pixels)), axis=-1)


def resize_weights(length: int, size: int) -> np.ndarray:
    """Build the (size, length) matrix that resizes one axis, using a triangle filter widened when downsampling."""
    scale = length / size
    distance = np.abs(
        (np.arange(length) + 0.5) - (np.arange(size)[:, None] + 0.5) * scale
    )
    weights = np.maximum(0, 1 - distance / max(scale, 1))
    return (weights / weights.sum(axis=1, keepdims=True)).astype(np.float32)


@lru_cache(maxsize=1024)
def _resize_bands(length: int, size: int) -> list[tuple[slice, slice, np.ndarray]]:
    """Split `resize_weights` into blocks along its diagonal. Skipping the surrounding zeros is five times faster."""
    weights = resize_weights(length, size)
    step = max(16, 24 * size // length)
    bands = []
    for start in range(0, size, step):
        target = slice(start, start + step)
        nonzero_cols = np.flatnonzero(weights[target].any(axis=0))
        source = slice(nonzero_cols[0], nonzero_cols[-1] + 1)
        bands.append((target, source, weights[target, source].copy()))
    return bands


def resize(picture: np.ndarray, size: int) -> np.ndarray:
    """Resize the image to a square with bilinear interpolation, ignoring its aspect ratio."""
    channels, height, width = picture.shape
    picture = np.ascontiguousarray(picture, np.float32)
    width_resized = np.empty((channels, height, size), np.float32)
    resized = np.empty((channels, size, size), np.float32)
    for target, source, weights in _resize_bands(width, size):
        np.matmul(picture[:, :, source], weights.T, out=width_resized[:, :, target])
    for target, source, weights in _resize_bands(height, size):
        np.matmul(weights, width_resized[:, source], out=resized[:, target])
    return resized


def flip_horizontal(picture: np.ndarray) -> np.ndarray:
    """Flip the image horizontally."""
    return picture[:, :, ::-1]


def crop(picture: np.ndarray, box: Sequence[int]) -> np.ndarray:
    """Crop the image to a (top, left, height, width) box."""
    top, left, height, width = box
    return picture[:, top : top + height, left : left + width]


def jitter(
    picture: np.ndarray, amounts: Sequence[float], step_order: str
) -> np.ndarray:
    """Adjust brightness, contrast, saturation and hue by `amounts`, in the order given by `step_order`."""
    picture = np.array(picture, np.float32, order="C")
    is_rgb = len(picture) == 3
    for step in step_order:
        amount = amounts[JITTER_STEPS.index(step)]
        if step == "b":
            _blend(picture, None, amount)
        elif step == "c":
            _blend(picture, _to_grayscale(picture.mean(axis=(1, 2))), amount)
        elif step == "s" and is_rgb:
            _blend(picture, _to_grayscale(picture), amount)
        elif step == "h" and is_rgb:
            _shift_hue(picture, amount)
    return picture


@dataclass
class Augmenter:
    """Apply per-epoch augmentations to a single image.

    Flipping commutes with resizing, so an image that is only flipped keeps its original size. One resized
    copy and its flipped version are cached and reused by all epochs that apply jitter and cropping.
    """

    picture: np.ndarray
    size: int

    def view(self, params: Mapping | None) -> np.ndarray:
        """Apply an epoch's augmentation `params` (no-op for None). The caller must resize to the network input size."""
        if not (params and params["augmented"]):
            return (
                flip_horizontal(self.picture)
                if params and params["flipped"]
                else self.picture
            )
        jittered = jitter(
            self._mirrored if params["flipped"] else self._resized,
            params["jitter"],
            params["step_order"],
        )
        return crop(jittered, params["crop_box"])

    @cached_property
    def _resized(self) -> np.ndarray:
        return resize(self.picture, self.size)

    @cached_property
    def _mirrored(self) -> np.ndarray:
        return flip_horizontal(self._resized).copy()


def to_tensor(
    picture: np.ndarray, means: Sequence[float], stds: Sequence[float]
) -> np.ndarray:
    """Convert the image to a three-channel float tensor, normalizing each value v to (v / 255 - mean) / std."""
    rounded_mean, mean_residual, scale = _get_normalization_terms(
        tuple(means), tuple(stds)
    )
    tensor = round_to_uint8(picture).astype(np.float32) - rounded_mean
    tensor -= mean_residual
    tensor *= scale
    return tensor


@lru_cache(maxsize=8)
def _get_normalization_terms(
    means: tuple[float, ...], stds: tuple[float, ...]
) -> np.ndarray:
    """Return the rounded mean, its residual and the scale. Splitting the mean avoids float32 cancellation near it."""
    pixel_means = 255 * np.array(means)
    return np.float32(
        [
            np.rint(pixel_means),
            pixel_means - np.rint(pixel_means),
            1 / (255 * np.array(stds)),
        ]
    )[:, :, None, None]


def _to_grayscale(pixels: np.ndarray) -> np.ndarray:
    return (
        np.einsum("c,c...->...", _LUMA_WEIGHTS, pixels)
        if len(pixels) == 3
        else pixels[0]
    )


def _blend(picture: np.ndarray, base: np.ndarray | None, factor: float) -> None:
    picture *= factor
    if base is not None:
        picture += base * (1 - factor)
    if factor > 1:
        picture.clip(0, 255, out=picture)


def _shift_hue(picture: np.ndarray, turns: float) -> None:
    red, green, blue = picture
    min_rgb = picture.min(axis=0)
    max_rgb = picture.max(axis=0)
    chroma = max_rgb - min_rgb
    hue = 4 * chroma + red - green
    np.subtract(2 * chroma + blue, red, out=hue, where=max_rgb == green)
    np.subtract(green, blue, out=hue, where=max_rgb == red)
    hue /= chroma.clip(1e-6, np.inf)
    hue += 6 * turns
    hue -= 6 * np.floor(hue / 6)
    for channel, peak in zip(picture, _HUE_PEAKS):
        chroma_weight = np.subtract(hue, peak, out=channel)
        for offset in (3, 1):
            np.abs(chroma_weight, out=chroma_weight)
            chroma_weight -= offset
        chroma_weight.clip(0, 1, out=channel)
        channel *= chroma
        channel += min_rgb
