"""Decode PNG bytes stored in a DataFrame column, which Spark's built-in image source cannot read.

Supports non-interlaced 8-bit grayscale, RGB and RGBA files. JPEG files are read from a directory tree with
`rayfold.sources.images.read_decoded_images`.
"""

import struct
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np

from rayfold.kernels.arrays import chunk_by_cost

_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_CHANNELS_BY_COLOUR_TYPE = {0: 1, 2: 3, 6: 4}
_N_FILTERS = 5
_N_DIFFERENCES = 511
_BYTES_PER_CHUNK = 8 << 20


class _Scanlines(NamedTuple):
    """Decompressed image data. Each scanline is a filter type byte followed by that filter's residuals."""

    shape: tuple[int, int, int]
    data: bytes


def decode(files: Iterable[bytes | None]) -> Iterator[np.ndarray | None]:
    """Yield a (channel, row, column) uint8 array for each file, or None if it is not a complete PNG."""
    decompressed = map(_try_decompress, files)
    for chunk in chunk_by_cost(
        decompressed,
        lambda scanlines: len(scanlines.data) if scanlines else 1,
        _BYTES_PER_CHUNK,
    ):
        by_shape = defaultdict(list)
        for scanlines in filter(None, chunk):
            by_shape[scanlines.shape].append(scanlines.data)
        images = {
            shape: iter(_unfilter(data, *shape)) for shape, data in by_shape.items()
        }
        yield from (
            next(images[scanlines.shape]) if scanlines else None for scanlines in chunk
        )


def is_complete(file: bytes | None) -> bool:
    """Return whether `decode` would produce an image. Skips unfiltering, the most expensive step."""
    return _try_decompress(file) is not None


def _try_decompress(file: bytes | None) -> _Scanlines | None:
    if not file or not file.startswith(_SIGNATURE):
        return None
    try:
        return _decompress(file)
    except (ValueError, OverflowError, struct.error, zlib.error):
        return None


def _decompress(file: bytes) -> _Scanlines:
    (first_type, header), *chunks = _iter_chunks(file)
    width, height, bit_depth, colour_type, *methods = struct.unpack(">IIBBBBB", header)
    channels = _CHANNELS_BY_COLOUR_TYPE.get(colour_type)
    if (
        first_type != b"IHDR"
        or bit_depth != 8
        or any(methods)
        or not (width and height and channels)
    ):
        raise ValueError("unsupported header")
    stride = 1 + width * channels
    decompressor = zlib.decompressobj()
    data = decompressor.decompress(
        b"".join(body for chunk_type, body in chunks if chunk_type == b"IDAT"),
        height * stride + 1,
    )
    if (
        not decompressor.eof
        or len(data) != height * stride
        or max(data[::stride]) >= _N_FILTERS
    ):
        raise ValueError("damaged pixel data")
    return _Scanlines((height, width, channels), data)


def _iter_chunks(file: bytes) -> Iterator[tuple[bytes, bytes]]:
    start, chunk_type = len(_SIGNATURE), b""
    while chunk_type != b"IEND":
        length, chunk_type = struct.unpack_from(">I4s", file, start)
        end = start + 8 + length
        if struct.unpack_from(">I", file, end)[0] != zlib.crc32(file[start + 4 : end]):
            raise ValueError("wrong checksum")
        yield chunk_type, file[start + 8 : end]
        start = end + 4


@cache
def _build_predictor_table() -> np.ndarray:
    """Precompute each filter's prediction for every (left, up) pair, all relative to the upper-left pixel."""
    left, up = np.mgrid[-255:256, -255:256].astype(np.int16)
    dist_left = abs(up)
    dist_up = abs(left)
    dist_up_left = abs(left + up)
    paeth = np.where(
        dist_left <= np.minimum(dist_up, dist_up_left),
        left,
        np.where(dist_up <= dist_up_left, up, 0),
    )
    return np.stack([np.zeros_like(left), left, up, (left + up) >> 1, paeth]).ravel()


def _unfilter(
    buffers: list[bytes], height: int, width: int, channels: int
) -> np.ndarray:
    """Reverse the scanline filters for a batch of same-shape images, returning (image, channel, row, column) bytes.

    A pixel depends only on its left, upper and upper-left neighbours, so each anti-diagonal is decoded across
    the batch in one vectorised step that needs only the previous two anti-diagonals.
    """
    scanlines = np.frombuffer(b"".join(buffers), np.uint8).reshape(
        len(buffers), height, -1
    )
    filter_types = np.repeat(scanlines[:, :, 0].T, channels, axis=1).astype(np.int32)
    table_offsets = (filter_types * _N_DIFFERENCES + 255) * _N_DIFFERENCES + 255
    is_filtered = np.sign(filter_types)
    predictors = _build_predictor_table()

    pixels = (
        scanlines[:, :, 1:]
        .reshape(-1, height, width, channels)
        .transpose(1, 2, 0, 3)
        .copy()
    )
    flat = pixels.reshape(height * width, -1)
    # Anti-diagonal buffers are indexed by row, with a leading row of zeros as padding above the image.
    prev2, prev = np.zeros((2, height + 1, flat.shape[1]), np.int32)
    for diagonal in range(height + width - 1):
        top = max(0, diagonal - width + 1)
        bottom = min(height, diagonal + 1)
        current = flat[diagonal + top * (width - 1) :: max(width - 1, 1)][
            : bottom - top
        ]
        left = prev[top + 1 : bottom + 1]
        up = prev[top:bottom]
        up_left = prev2[top:bottom]
        indices = (
            table_offsets[top:bottom]
            + (left - up_left) * _N_DIFFERENCES
            + (up - up_left)
        )
        current += (
            predictors.take(indices) + up_left * is_filtered[top:bottom]
        ).astype(np.uint8)
        prev2[top + 1 : bottom + 1] = current
        prev2, prev = prev, prev2
    return np.ascontiguousarray(pixels.transpose(2, 3, 0, 1))
