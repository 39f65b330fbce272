"""Stream WARC files (ISO 28500) to and from a table of record chunks without buffering whole records.

Each row of the chunk table holds one slice of a record's payload:

- `record_id` and the zero-based `chunk_no` identify the chunk. Every record has at least one, which may be empty.
- `headers` holds the record's WARC fields, and `http_header` holds the bytes before the payload in an HTTP block.
- `data` holds the payload slice.

Reading adds `archive`, `is_last`, `bytes_so_far` and `digest_so_far`. The last two are the cumulative size and
base32 SHA-1 of the payload through the end of the chunk, so on the last chunk they describe the whole payload.
"""

import base64
import gzip
import hashlib
import io
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from rayfold.kernels.arrays import chunk_by_cost
from rayfold.llm.frames import materialize
from rayfold.runtime import map_in_arrow, default_partition_count
from rayfold.sources import files
from rayfold.sources.tables import materialize_table

# Small enough that Spark's default batches of thousands of rows fit in memory.
CHUNK_BYTES = 64 << 10

MAX_HEADER_BYTES = 4 << 20

_BATCH_BYTES = 8 << 20
_BUFFER_BYTES = 1 << 20
_HEADER_COST = 1024
_GZIP_LEVEL = 4
_END_OF_RECORD = b"\r\n\r\n"

_CHUNK_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_header": pa.binary(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
    }
)


def write_archives(
    chunks: DataFrame, folder: str, file_bytes: int = 1 << 30, in_order: bool = False
) -> DataFrame:
    """Write a chunk table as `.warc.gz` files of about `file_bytes`, and return their `path` and `n_records`.

    Each record is a separate gzip member, and its `Content-Length` must match its chunks. Set `in_order` to skip the
    shuffle if each record's chunks are already contiguous and ordered within a partition.

    Tasks write to temporary `.open` files. Only files from committed task attempts are renamed to their final paths,
    so retried and speculative tasks cannot duplicate a record. The file list is saved to `_archives` in the folder.
    """
    folder = files.qualify_path(chunks.sparkSession, folder)
    if files.exists(chunks.sparkSession, f"{folder}/_archives"):
        raise FileExistsError(f"{folder} already holds archives")
    chunks = chunks.select("record_id", "chunk_no", "headers", "http_header", "data")
    if not in_order:
        chunks = chunks.repartition("record_id").sortWithinPartitions(
            "record_id", "chunk_no"
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        records = (
            record_chunks for _, record_chunks in groupby(rows, itemgetter("record_id"))
        )
        for first_record in records:
            path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
            n_records = _write_archive(
                f"{path}.open", chain([first_record], records), file_bytes
            )
            yield pa.record_batch({"path": [path], "n_records": [n_records]})

    def commit_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_system, path in map(
                files.locate_in_task, batch["path"].to_pylist()
            ):
                if not file_system.get_file_info(path).is_file:
                    file_system.move(f"{path}.open", path)
            yield batch

    staged = materialize(
        map_in_arrow(chunks, write_partition, "path string, n_records bigint"),
        "open-archives",
    )
    return materialize_table(
        map_in_arrow(staged, commit_files, staged.schema), f"{folder}/_archives"
    )


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the plain or gzipped WARC files in the `path` column into a chunk table, streaming each in a single task.

    The paths may come from `write_archives` or from Spark's `binaryFile` source. A truncated or non-WARC file raises
    an error that includes its path.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        rows = (row for path in paths for row in _read_archive(path, chunk_bytes))
        for batch_rows in chunk_by_cost(
            rows, lambda row: len(row["data"]) + _HEADER_COST, _BATCH_BYTES
        ):
            yield pa.RecordBatch.from_pylist(batch_rows, _CHUNK_SCHEMA)

    archive_paths = (
        archives.select("path")
        .dropna()
        .repartition(default_partition_count(archives.sparkSession))
    )
    return map_in_arrow(archive_paths, read_partition, from_arrow_schema(_CHUNK_SCHEMA))


def _write_archive(uri: str, records: Iterable[Iterator[dict]], file_bytes: int) -> int:
    """Write records until the file reaches `file_bytes`, and return the number written."""
    file_system, path = files.locate_in_task(uri)
    file_system.create_dir(posixpath.dirname(path))
    n_records = 0
    with file_system.open_output_stream(
        path, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        for chunks in records:
            with gzip.GzipFile("", "wb", _GZIP_LEVEL, file, mtime=0) as member:
                member.writelines(_serialize_record(chunks))
            n_records += 1
            if file.tell() >= file_bytes:
                break
    return n_records


def _serialize_record(chunks: Iterator[dict]) -> Iterator[bytes]:
    first_chunk = next(chunks)
    fields = [f"{name}: {value}" for name, value in first_chunk["headers"]]
    if any("\n" in field or "\r" in field for field in fields):
        raise ValueError(
            f"a header of record {first_chunk['record_id']} holds a line break"
        )
    yield "\r\n".join(["WARC/1.1", *fields, "", ""]).encode()
    remaining_bytes = int(_get_header_value(first_chunk["headers"], "content-length"))
    for part in chain(
        [first_chunk["http_header"], first_chunk["data"]],
        map(itemgetter("data"), chunks),
    ):
        remaining_bytes -= len(part or b"")
        yield part or b""
    if remaining_bytes:
        raise ValueError(
            f"the chunks of record {first_chunk['record_id']} miss its Content-Length by {remaining_bytes} bytes"
        )
    yield _END_OF_RECORD


def _read_archive(uri: str, chunk_bytes: int) -> Iterator[dict]:
    file_system, path = files.locate_in_task(uri)
    try:
        with io.BufferedReader(
            file_system.open_input_stream(path, compression=None), _BUFFER_BYTES
        ) as file:
            stream = (
                gzip.GzipFile(fileobj=file)
                if file.peek(2).startswith(b"\x1f\x8b")
                else file
            )
            while line := stream.readline(MAX_HEADER_BYTES):
                if line.startswith(b"WARC/"):
                    yield from (
                        chunk | {"archive": uri}
                        for chunk in _read_record(stream, chunk_bytes)
                    )
                elif line.strip():
                    raise ValueError(f"a record starts with {line[:20]!r}")
    except (ValueError, EOFError, gzip.BadGzipFile) as error:
        raise ValueError(f"{uri} is not a sound WARC file: {error}") from error


def _read_record(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    unfolded_header = (
        _read_header(stream, MAX_HEADER_BYTES)
        .replace(b"\r\n ", b" ")
        .replace(b"\r\n\t", b" ")
    )
    fields = (
        line.decode(errors="replace").partition(":")
        for line in unfolded_header.splitlines()
        if line
    )
    headers = list({name: value.strip(" \t") for name, _, value in fields}.items())
    block_bytes = int(_get_header_value(headers, "content-length"))
    is_http = _get_header_value(headers, "content-type").startswith("application/http")
    http_header = (
        _read_header(stream, min(block_bytes, MAX_HEADER_BYTES)) if is_http else b""
    )
    record = {
        "record_id": _get_header_value(headers, "warc-record-id"),
        "headers": headers,
        "http_header": http_header,
    }

    payload_bytes = block_bytes - len(http_header)
    digest = hashlib.sha1()
    for chunk_no, start in enumerate(range(0, max(payload_bytes, 1), chunk_bytes)):
        end = min(start + chunk_bytes, payload_bytes)
        data = stream.read(max(end - start, 0))
        if len(data) != end - start:
            raise EOFError(f"record {record['record_id']} is cut off")
        digest.update(data)
        progress = {
            "bytes_so_far": end,
            "digest_so_far": base64.b32encode(digest.digest()).decode(),
        }
        yield record | progress | {
            "chunk_no": chunk_no,
            "is_last": end == payload_bytes,
            "data": data,
        }


def _read_header(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, or at most `max_bytes`."""
    header = bytearray()
    while len(header) < max_bytes:
        line = stream.readline(max_bytes - len(header))
        header += line
        if not line.strip(b"\r\n"):
            break
    return bytes(header)


def _get_header_value(headers: list[tuple[str, str]], lowercase_name: str) -> str:
    return next(
        (value for name, value in headers if name.lower() == lowercase_name), ""
    )
