"""The single entry point for processing image rows in Python workers.

Each image job is a single Arrow pass that decodes, computes and returns only the required output.
An image table stores each image in one of three formats, the first two of which may be mixed:

- `file_bytes`: an encoded PNG;
- `height`, `width`, `n_channels`, `pixels`: grayscale, BGR or BGRA bytes from Spark's image data source;
- `height`, `width`, `pixels`: RGB bytes from this package's transforms.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import repeat
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rayfold.kernels import png
from rayfold.kernels.arrays import chunk_by_cost
from rayfold.runtime import map_in_arrow

IMAGE_COLUMNS = ("file_bytes", "height", "width", "n_channels", "pixels")

# A task buffers results for at most this many images (38 MB as tensors), or fewer if the images are large.
_ROWS_PER_SLICE = 64
_BYTES_PER_SLICE = 64 << 20

# Channel indices that convert between RGB(A) and BGR(A) in either direction, keyed by channel count.
RGB_TO_BGR_INDICES = {1: [0], 3: [2, 1, 0], 4: [2, 1, 0, 3]}


def map_image_batches(
    images: DataFrame,
    func: Callable[..., Iterable[Sequence]],
    output_ddl: str,
    *,
    using: Sequence[str] = (),
    keep_alpha: bool = False,
) -> DataFrame:
    """Replace the image columns with `readable`, `source_height`, `source_width` and the `output_ddl` columns.

    `func` takes a list of (channel, row, column) images, plus a list of values for each `using` column,
    and returns one tuple per image. Rows for unreadable files are kept, with null results. All other columns
    pass through Python, which is opaque to the optimizer, so select and filter first.
    """
    passthrough_fields = [
        column for column in images.schema if column.name not in IMAGE_COLUMNS
    ]
    result_schema = StructType.fromDDL(
        f"readable boolean, source_height int, source_width int, {output_ddl}".rstrip(
            ", "
        )
    )
    arrow_schema = to_arrow_schema(result_schema)
    unreadable_result = (False, *[None] * (len(result_schema) - 1))

    def process_chunk(
        batch: pa.RecordBatch, decoded_images: list[np.ndarray | None]
    ) -> pa.RecordBatch:
        readable_indices = [
            i for i, image in enumerate(decoded_images) if image is not None
        ]
        results = [unreadable_result] * len(decoded_images)
        if readable_indices:
            readable_images = [
                decoded_images[i][: 4 if keep_alpha else 3] for i in readable_indices
            ]
            extra_args = [
                batch[name].take(readable_indices).to_pylist() for name in using
            ]
            for i, values in zip(
                readable_indices, func(readable_images, *extra_args), strict=True
            ):
                results[i] = (True, *decoded_images[i].shape[1:], *values)
        batch = batch.select([column.name for column in passthrough_fields])
        for field, values in zip(arrow_schema, zip(*results), strict=True):
            batch = batch.append_column(field, pa.array(values, field.type))
        return batch

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for chunk in chunk_by_cost(
                iter_decoded_images(batch), _estimate_image_bytes, _BYTES_PER_SLICE
            ):
                yield process_chunk(batch.slice(offset, len(chunk)), chunk)
                offset += len(chunk)

    return map_in_arrow(
        images, process_partition, StructType([*passthrough_fields, *result_schema])
    )


def map_image_rows(
    images: DataFrame, func: Callable[..., Sequence], output_ddl: str, **options: Any
) -> DataFrame:
    """Apply `func` to each image and its `using` values. Row-wise version of `map_image_batches`."""
    return map_image_batches(images, partial(map, func), output_ddl, **options)


def mark_readable(images: DataFrame, keep_picture: bool = True) -> DataFrame:
    """Add `readable` without decoding pixels. Image columns are kept unchanged if `keep_picture`, else dropped."""
    passthrough_schema = StructType(
        [
            column
            for column in images.schema
            if keep_picture or column.name not in IMAGE_COLUMNS
        ]
    )
    validators = {"file_bytes": png.is_complete, "pixels": bool}

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payload_cols = validators.keys() & batch.column_names
            valid_masks = [
                [validators[name](value.as_py()) for value in batch[name]]
                for name in payload_cols
            ]
            yield batch.select(passthrough_schema.names).append_column(
                "readable", pa.array(np.any(valid_masks, axis=0))
            )

    return map_in_arrow(
        images,
        process_partition,
        StructType(list(passthrough_schema)).add("readable", "boolean"),
    )


def select_image_columns(images: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `image_path`, `extra_cols` and any image columns present."""
    return images.select(
        "image_path",
        *extra_cols,
        *(name for name in IMAGE_COLUMNS if name in images.columns),
    )


def _estimate_image_bytes(picture: np.ndarray | None) -> int:
    return max(
        0 if picture is None else picture.size, _BYTES_PER_SLICE // _ROWS_PER_SLICE
    )


def iter_decoded_images(batch: pa.RecordBatch) -> Iterator[np.ndarray | None]:
    """Yield each row's grayscale, RGB or RGBA image, or None if it is missing or unreadable. Runs on executors."""
    png_images = (
        png.decode(batch["file_bytes"].to_pylist())
        if "file_bytes" in batch.schema.names
        else repeat(None)
    )
    raw_images = (
        _iter_pixel_arrays(batch)
        if "pixels" in batch.schema.names
        else repeat(None, len(batch))
    )
    return (
        png_image if raw_image is None else raw_image
        for png_image, raw_image in zip(png_images, raw_images)
    )


def _iter_pixel_arrays(batch: pa.RecordBatch) -> Iterator[np.ndarray | None]:
    is_bgr = "n_channels" in batch.schema.names
    for height, width, data in zip(
        *(batch[name].to_pylist() for name in ("height", "width", "pixels"))
    ):
        if not data:
            yield None
            continue
        image = (
            np.frombuffer(data, np.uint8).reshape(height, width, -1).transpose(2, 0, 1)
        )
        yield (
            image[RGB_TO_BGR_INDICES[len(image)]]
            if is_bgr
            else np.ascontiguousarray(image)
        )
