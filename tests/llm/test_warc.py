import base64
import gzip
import hashlib
import tracemalloc
import zlib
from datetime import UTC, datetime

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from rayfold.llm import queries, queries_sql, warc, warc_files
from rayfold.runtime import create_local_df
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    sort_null_safe,
    generate_text,
    records,
    run_sql,
    table,
    with_conflicting_columns,
)

NOON = datetime(2024, 1, 1, 12, tzinfo=UTC)

# Synthetic pages, one of which mimics WARC record framing.
PAGES = [
    (1, "http://a.example/1", "<p>same</p>"),
    (3, "http://a.example/3", "<p>same</p>"),
    (None, "http://a.example/none", "<p>same</p>"),
    (4, None, None),
    (5, "", ""),
    (
        6,
        "http://a.example/ é\r\nWARC-Type: forged",
        "x\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n漢😀",
    ),
    (7, "http://a.example/long", generate_text(7, 3000)),
    (7, "http://a.example/long", generate_text(7, 3000)),
]


def compute_payload_digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def reference_warc_records(pages):
    for page_id, _, html in set(pages):
        payload = (html or "").encode()
        response_id = max(
            other_id
            for other_id, _, other_html in pages
            if (other_html or "") == (html or "") and other_id is not None
        )
        type_fields = (
            ("response", None) if page_id == response_id else ("revisit", response_id)
        )
        yield page_id, len(payload), compute_payload_digest(payload), *type_fields, True


def read_gzip_members(directory):
    """Yield (header fields, block) for each gzip member of the completed archives, without using rayfold's reader."""
    for data in (path.read_bytes() for path in directory.glob("*.warc.gz")):
        while data:
            decompressor = zlib.decompressobj(31)
            header, _, body = decompressor.decompress(data).partition(b"\r\n\r\n")
            version, *lines = header.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            assert (
                version == "WARC/1.1"
                and body[int(fields["Content-Length"]) :] == b"\r\n\r\n"
            )
            yield fields, body[:-4]
            data = decompressor.unused_data


def make_paths_df(spark, *paths):
    return create_local_df(spark, [(f"file:{path}",) for path in paths], "path string")


def test_query_matches_reference_sql(spark, study_dir):
    assert_same_rows(
        queries.archived_pages(spark, study_dir),
        run_sql(queries_sql.ARCHIVED_PAGES, study_dir),
    )


def test_edge_case_pages_produce_valid_warc_records(spark, tmp_path, any_size):
    archives = warc.archive_pages(
        with_conflicting_columns(table(spark, "pages", PAGES)),
        str(tmp_path / "a b"),
        NOON,
    )
    assert records(
        warc.list_pages(warc_files.read_archives(archives))
    ) == sort_null_safe(reference_warc_records(PAGES))

    by_id = {
        fields.get(warc.PAGE_ID_FIELD): (fields, block)
        for fields, block in read_gzip_members(tmp_path / "a b")
    }
    assert by_id["6"][1].partition(b"\r\n\r\n")[2].decode() == PAGES[5][2]
    assert (
        by_id["6"][0]["WARC-Target-URI"]
        == "http://a.example/%20é%0D%0AWARC-Type:%20forged"
    )
    assert (
        by_id["1"][0]["WARC-Refers-To"] == by_id["3"][0]["WARC-Record-ID"]
        and b"same" not in by_id["1"][1]
    )
    assert by_id["4"][0]["WARC-Date"] == "2024-01-01T12:00:00Z"


def test_chunks_have_running_digests_and_round_trip_in_any_order(spark, tmp_path):
    chunks = warc.build_page_chunks(table(spark, "pages", PAGES), NOON, chunk_bytes=7)
    archives = warc_files.write_archives(
        chunks.repartition(5), str(tmp_path / "first"), file_bytes=1
    )
    assert [row.n_records for row in archives.collect()] == [1] * 7

    reloaded = warc_files.read_archives(archives, chunk_bytes=1000)
    payload = b""
    for chunk in (
        reloaded.filter(reloaded.headers[warc.PAGE_ID_FIELD] == "7")
        .orderBy("chunk_no")
        .collect()
    ):
        payload += chunk.data
        assert len(chunk.data) <= 1000 and chunk.is_last == (
            payload == PAGES[-1][2].encode()
        )
        assert (chunk.bytes_so_far, chunk.digest_so_far) == (
            len(payload),
            compute_payload_digest(payload),
        )

    warc_files.write_archives(reloaded, str(tmp_path / "second"))
    assert sort_null_safe(read_gzip_members(tmp_path / "second")) == sort_null_safe(
        read_gzip_members(tmp_path / "first")
    )
    with pytest.raises(FileExistsError):
        warc_files.write_archives(reloaded, str(tmp_path / "second"))


def test_reads_oversized_record_with_bounded_memory(tmp_path):
    n_bytes = 64 << 20
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id:\r\n <urn:x>\r\nContent-Length: {n_bytes}\r\n\r\n"
    (tmp_path / "large.warc.gz").write_bytes(
        gzip.compress(header.encode() + bytes(n_bytes) + b"\r\n\r\n", 1)
    )
    tracemalloc.start()
    chunks = warc_files._read_archive(f"file:{tmp_path}/large.warc.gz", 1 << 20)
    last_chunks = [
        (chunk["record_id"], chunk["chunk_no"], chunk["digest_so_far"])
        for chunk in chunks
        if chunk["is_last"]
    ]
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        last_chunks == [("<urn:x>", 63, compute_payload_digest(bytes(n_bytes)))]
        and peak < n_bytes / 8
    )


@pytest.mark.parametrize(
    "content",
    [b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort", b"<html>", b"WARC/1.1\r\n"],
)
def test_corrupt_file_error_includes_file_name(spark, tmp_path, content):
    (tmp_path / "damaged.warc").write_bytes(content)
    with pytest.raises(PythonException, match="damaged.warc is not a sound WARC file"):
        warc_files.read_archives(
            make_paths_df(spark, tmp_path / "damaged.warc")
        ).collect()


def test_task_retry_does_not_duplicate_records(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    chunks = warc.build_page_chunks(table(spark, "pages", PAGES), NOON).coalesce(1)
    warc_files.write_archives(
        chunks.mapInArrow(fail_first_attempt, chunks.schema),
        str(tmp_path),
        1,
        in_order=True,
    )
    assert len(list(read_gzip_members(tmp_path))) == 7


def test_empty_input(spark, tmp_path):
    archives = warc.archive_pages(table(spark, "pages", []), str(tmp_path))
    assert warc.list_pages(warc_files.read_archives(archives)).isEmpty()
