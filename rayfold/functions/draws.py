"""Deterministic random sampling based on hashes of a seed and row keys.

Values depend only on the seed and the data, so they are stable across task retries, repartitioning and
newly added rows. `rand` and `randomSplit` provide none of these guarantees.
"""

import math
from collections.abc import Callable, Mapping
from itertools import accumulate, permutations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    exp,
    get,
    lit,
    md5,
    rint,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from rayfold.defaults import IMAGE_SIZE, SEED, SPLIT_WEIGHTS
from rayfold.kernels.pixels import JITTER_STEPS

# Augmentation settings. AUGMENT_PROBABILITY gates both color jitter and cropping. Jitter factors apply to
# brightness, contrast and saturation. Hue shift is in turns, and crop area is a fraction of the image.
FLIP_PROBABILITY = 0.5
AUGMENT_PROBABILITY = 0.5
JITTER_FACTOR_RANGE = (0.8, 1.2)
HUE_SHIFT_RANGE = (-0.2, 0.2)
CROP_AREA_RANGE = (0.85, 1.0)
CROP_RATIO_RANGE = (3 / 4, 4 / 3)
MAX_CROP_ATTEMPTS = 10

JITTER_NAMES = ("brightness", "contrast", "saturation", "hue")


def assign_split(
    key: Column, weights: Mapping[str, float] = SPLIT_WEIGHTS, seed: int = SEED
) -> Column:
    """Assign a group key to a named split, with probability proportional to the split's weight.

    A null key returns null. Assignment uses an MD5 digest prefix so that any SQL engine can reproduce it.
    """
    total_weight = sum(weights.values())
    if not 0 < total_weight < math.inf or min(weights.values()) < 0:
        raise ValueError(
            f"split weights must be finite, not negative and not all 0: {dict(weights)}"
        )
    hash_prefix = substring(md5(concat(lit(f"{seed}:"), key)), 1, 8)
    *leading_splits, last_split = [
        name for name, weight in weights.items() if weight > 0
    ]
    split = when(key.isNull(), None)
    for name, cumulative_weight in zip(
        leading_splits, accumulate(weights[name] for name in leading_splits)
    ):
        split = split.when(
            hash_prefix
            <= f"{math.ceil(cumulative_weight / total_weight * 16**8) - 1:08x}",
            name,
        )
    return split.otherwise(last_split)


def make_random_key(seed: int, *cols: Column | str) -> Column:
    """Hash the seed and the given columns into a 64-bit random key."""
    return xxhash64(lit(seed).cast("bigint"), *cols)


def make_image_key(epoch_no: Column | int, seed: int = SEED) -> Column:
    """Return the random key used for all of an image's sampling in one epoch."""
    return make_random_key(seed, lit(epoch_no).cast("bigint"), "image_path")


def uniform(key: Column, salt: str, low: float = 0.0, high: float = 1.0) -> Column:
    """Sample uniformly from [low, high). Different salts give independent samples for the same key."""
    return (
        shiftrightunsigned(xxhash64(key, lit(salt)), 12) * ((high - low) / 2**52) + low
    )


def sample_flip(key: Column) -> Column:
    """Sample whether to flip the image horizontally."""
    return uniform(key, "flip") < FLIP_PROBABILITY


def sample_augment_flag(key: Column) -> Column:
    """Sample a single flag that enables both color jitter and cropping."""
    return uniform(key, "augment") < AUGMENT_PROBABILITY


def sample_jitter(key: Column) -> Column:
    """Sample an array of the brightness, contrast and saturation factors and the hue shift."""
    ranges = (
        JITTER_FACTOR_RANGE,
        JITTER_FACTOR_RANGE,
        JITTER_FACTOR_RANGE,
        HUE_SHIFT_RANGE,
    )
    return array(
        *(uniform(key, name, *bounds) for name, bounds in zip(JITTER_NAMES, ranges))
    )


def sample_jitter_order(key: Column) -> Column:
    """Sample the order of the four jitter steps as a permutation of `JITTER_STEPS`."""
    orders = ["".join(order) for order in permutations(JITTER_STEPS)]
    return get(
        F.split(lit(" ".join(orders)), " "),
        uniform(key, "order", 0, len(orders)).cast("int"),
    )


def sample_crop_box(key: Column, size: int = IMAGE_SIZE) -> Column:
    """Sample a (top, left, height, width) crop of a square image: the first attempt that fits, else the full image."""

    def sample_candidate(attempt_key: Column) -> Column:
        def build_box_if_valid(dims: Column) -> Column:
            height, width = dims[0], dims[1]
            top = uniform(attempt_key, "top") * (size + 1 - height)
            left = uniform(attempt_key, "left") * (size + 1 - width)
            return when(
                (height <= size) & (width <= size),
                array(top, left, height, width).cast("array<int>"),
            )

        side = sqrt(uniform(attempt_key, "area", *CROP_AREA_RANGE)) * size
        sqrt_ratio = exp(
            uniform(
                attempt_key,
                "ratio",
                *(math.log(ratio) / 2 for ratio in CROP_RATIO_RANGE),
            )
        )
        dims = _evaluate_once(
            array(side, sqrt_ratio),
            lambda pair: array(rint(pair[0] / pair[1]), rint(pair[0] * pair[1])),
        )
        return _evaluate_once(dims, build_box_if_valid)

    def retry_if_null(acc: Column, attempt_no: Column) -> Column:
        return coalesce(
            acc, _evaluate_once(xxhash64(key, attempt_no), sample_candidate)
        )

    first_valid_box = aggregate(
        sequence(lit(1), lit(MAX_CROP_ATTEMPTS)),
        lit(None).cast("array<int>"),
        retry_if_null,
    )
    return coalesce(first_valid_box, lit([0, 0, size, size]))


def sample_augmentation_params(key: Column, size: int = IMAGE_SIZE) -> Column:
    """Sample an image's augmentation struct for one epoch. Jitter and crop fields are null unless `augmented`."""

    def build_params(random_key: Column) -> Column:
        augmented = sample_augment_flag(random_key)
        return struct(
            sample_flip(random_key).alias("flipped"),
            augmented.alias("augmented"),
            when(augmented, sample_jitter(random_key)).alias("jitter"),
            when(augmented, sample_jitter_order(random_key)).alias("step_order"),
            when(augmented, sample_crop_box(random_key, size)).alias("crop_box"),
        )

    return _evaluate_once(key, build_params)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark recomputes each reference in a higher-order function."""
    return transform(array(value), func)[0]
