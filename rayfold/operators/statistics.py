"""Per-channel statistics for an image dataset, and the normalization constants derived from them.

Each image is reduced to seven values in the task that decodes it. All downstream aggregates are sums, so
statistics can be grouped, updated incrementally each day or stored as streaming state.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, posexplode, when

from rayfold.defaults import PRETRAINED_MEANS, PRETRAINED_STDS
from rayfold.functions.text import parse_decimal_sql
from rayfold.functions.vectors import is_finite_vector
from rayfold.operators.pictures import map_image_rows, select_image_columns
from rayfold.operators.splits import (
    DEFAULT_PREPARATION,
    Preparation,
    has_patient,
    pad_missing_splits,
)
from rayfold.schema import STATISTICS_COLUMNS

# Additive aggregates: two counts, plus each statistic summed over the images.
TOTAL_COLUMNS = (
    "n_images",
    "n_unreadable",
    *(f"sum_{name}" for name in STATISTICS_COLUMNS),
)

# Maps each definition of the dataset standard deviation to its column in `channel_std_modes`.
STD_MODES = {
    "mean_of_stds": "mean_of_stds",
    "pooled": "pooled_std",
    "legacy": "legacy_std",
}


@dataclass(frozen=True)
class ChannelStats:
    """RGB means and standard deviations, on a 0 to 1 scale, used to normalize images."""

    means: Sequence[float]
    stds: Sequence[float]

    def __post_init__(self) -> None:
        all_finite = all(
            value is not None and math.isfinite(value)
            for value in (*self.means, *self.stds)
        )
        if (
            len(self.means) != 3
            or len(self.stds) != 3
            or not all_finite
            or min(self.stds) <= 0
        ):
            raise ValueError(
                f"normalization needs three finite means and three positive deviations: {self}"
            )

    @classmethod
    def from_row(cls, row: Row) -> "ChannelStats":
        """Create an instance from a row with columns `mean_r` through `std_b`."""
        values = tuple(row[name] for name in STATISTICS_COLUMNS)
        return cls(values[:3], values[3:])

    @classmethod
    def of(cls, images: DataFrame) -> "ChannelStats":
        """Compute normalization constants in a single pass over an image table."""
        return cls.from_row(channel_statistics(compute_image_stats(images)).first())


PRETRAINED_STATS = ChannelStats(PRETRAINED_MEANS, PRETRAINED_STDS)
IDENTITY_STATS = ChannelStats((0.0, 0.0, 0.0), (1.0, 1.0, 1.0))


def _compute_moments(picture: np.ndarray) -> tuple[int, list[float], list[float]]:
    """Return the pixel count and the per-channel means and standard deviations.

    Sums remain integers until the last step, so a constant image has a standard deviation of exactly 0.
    """
    intensities = picture.reshape(len(picture), -1).astype(np.float64)
    n = intensities.shape[1]
    repeats = 3 // len(picture)
    sums = list(map(int, intensities.sum(axis=1)))
    sums_of_squares = map(int, np.vecdot(intensities, intensities))
    stds = [
        math.sqrt(n * sum_sq - total * total) / n
        for total, sum_sq in zip(sums, sums_of_squares)
    ]
    return n, [total / n for total in sums] * repeats, stds * repeats


def compute_image_stats(images: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Compute `readable`, `n_pixels`, and the RGB `means` and population `stds` for each file."""
    schema = "n_pixels bigint, means array<double>, stds array<double>"
    return map_image_rows(
        select_image_columns(images, *passthrough_columns), _compute_moments, schema
    ).drop("source_height", "source_width")


def image_moments(image_stats: DataFrame) -> DataFrame:
    """Return the pixel mean and standard deviation of each readable image, with one row per channel."""
    return image_stats.select(
        "*", posexplode("means").alias("channel_no", "pixel_mean")
    ).selectExpr(
        "image_path",
        "substring('RGB', channel_no + 1, 1) AS channel",
        "n_pixels",
        "pixel_mean",
        "stds[channel_no] AS pixel_std",
    )


def aggregate_totals(image_stats: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate per-image statistics into `TOTAL_COLUMNS`, grouped by `keys` if given."""
    stat_exprs = [
        f"{array_column}[{channel}]"
        for array_column in ("means", "stds")
        for channel in range(3)
    ]
    agg_exprs = [
        "count_if(readable)",
        "count_if(NOT readable)",
        *(f"sum({expr})" for expr in stat_exprs),
    ]
    return image_stats.groupBy(*keys).agg(
        *(F.expr(f"{expr} AS {name}") for expr, name in zip(agg_exprs, TOTAL_COLUMNS))
    )


def totals_to_statistics(totals: DataFrame) -> DataFrame:
    """Convert the sums in `TOTAL_COLUMNS` to the six channel statistics, weighting all images equally."""
    passthrough_columns = [
        name for name in totals.columns if not name.startswith("sum_")
    ]
    stat_exprs = [
        f"try_divide(sum_{name}, n_images) / 255 AS {name}"
        for name in STATISTICS_COLUMNS
    ]
    return totals.selectExpr(*passthrough_columns, *stat_exprs)


def channel_statistics(image_stats: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute `n_images`, `n_unreadable` and the six channel statistics, grouped by `keys` if given."""
    return totals_to_statistics(aggregate_totals(image_stats, *keys))


def cumulative_statistics(daily_totals: DataFrame) -> DataFrame:
    """Compute running channel statistics per `folder` for each `arrival_date` that has a readable image.

    Each window partition holds only one row per calendar day.
    """
    return totals_to_statistics(
        daily_totals.filter("n_images > 0").selectExpr(
            "folder",
            "arrival_date",
            "n_images AS n_new",
            *(
                f"sum({name}) OVER (PARTITION BY folder ORDER BY arrival_date) AS {name}"
                for name in TOTAL_COLUMNS
            ),
        )
    ).drop("n_unreadable")


def channel_std_modes(image_stats: DataFrame) -> DataFrame:
    """Compute each channel's mean and standard deviation, both averaged over images and pooled over pixels.

    `legacy_std` divides the average standard deviation by the image count a second time. It is included to
    identify older statistics files that contain this value and should not be used for normalization.
    """
    return (
        image_moments(image_stats)
        .groupBy("channel")
        .agg(
            F.expr("count(*) AS n_images"),
            F.expr("avg(pixel_mean) / 255 AS mean_of_means"),
            F.expr("avg(pixel_std) / 255 AS mean_of_stds"),
            F.expr("sum(n_pixels * pixel_mean) / sum(n_pixels) AS level"),
            F.expr(
                "sum(n_pixels * (pixel_std * pixel_std + pixel_mean * pixel_mean)) / sum(n_pixels) AS square"
            ),
        )
        .selectExpr(
            "* EXCEPT (level, square)",
            "level / 255 AS pooled_mean",
            "sqrt(greatest(square - level * level, 0)) / 255 AS pooled_std",
            "mean_of_stds / n_images AS legacy_std",
        )
    )


def channel_std(image_stats: DataFrame, mode: str) -> DataFrame:
    """Return a single row of `std_r`, `std_g` and `std_b` for the given mode in `STD_MODES`."""
    return channel_std_modes(image_stats).selectExpr(
        *(
            f"max({STD_MODES[mode]}) FILTER (WHERE channel = '{channel}') AS std_{channel.lower()}"
            for channel in "RGB"
        )
    )


def split_channel_statistics(
    train: DataFrame,
    test: DataFrame,
    images: DataFrame,
    preparation: Preparation = DEFAULT_PREPARATION,
) -> DataFrame:
    """Compute channel statistics over the distinct images of each split, `both` splits combined, and the `test` set."""
    splits = explode(array(preparation.split(), lit("both")))
    train_paths = (
        train.filter(has_patient())
        .select("image_path")
        .distinct()
        .withColumn("split", splits)
    )
    test_paths = test.select("image_path").distinct().withColumn("split", lit("test"))
    image_stats = compute_image_stats(images).join(
        train_paths.unionByName(test_paths), "image_path"
    )
    padded_df = pad_missing_splits(image_stats, [*preparation.weights, "both", "test"])
    return channel_statistics(padded_df, "split").drop("n_unreadable")


def parse_stats_lines(df: DataFrame) -> DataFrame:
    """Add the statistics columns parsed from `stats_line`.

    The columns are null unless the line contains six finite numbers and the last three are positive.
    """
    decimal_expr = parse_decimal_sql("trim(text)")
    is_valid = is_finite_vector("_figures", len(STATISTICS_COLUMNS)) & F.expr(
        "array_min(slice(_figures, 4, 3)) > 0"
    )
    return (
        df.withColumn(
            "_figures",
            F.expr(f"transform(split(stats_line, ','), text -> {decimal_expr})"),
        )
        .withColumn("_figures", when(is_valid, col("_figures")))
        .selectExpr(
            *df.columns,
            *(
                f"_figures[{index}] AS {name}"
                for index, name in enumerate(STATISTICS_COLUMNS)
            ),
        )
    )


def resolve_channel_stats(runs: DataFrame) -> DataFrame:
    """Resolve each run's normalization constants and their `origin`: `pretrained`, `file` or `invalid` (all null)."""
    pretrained_values = zip(
        STATISTICS_COLUMNS, (*PRETRAINED_STATS.means, *PRETRAINED_STATS.stds)
    )
    return parse_stats_lines(runs).selectExpr(
        "run_id",
        "CASE WHEN pretrained THEN 'pretrained' WHEN mean_r IS NULL THEN 'invalid' ELSE 'file' END AS origin",
        *(
            f"IF(pretrained, {value}D, {name}) AS {name}"
            for name, value in pretrained_values
        ),
    )
