"""Archive web pages as WARC records with deduplicated payloads, and list the contents of such archives."""

import string
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    conv,
    count,
    explode,
    format_string,
    greatest,
    isnotnull,
    length,
    lit,
    lower,
    lpad,
    map_filter,
    map_from_arrays,
    md5,
    nullif,
    nvl,
    regexp_replace,
    replace,
    sequence,
    sha1,
    sha2,
    struct,
    substring,
    to_json,
    transform_keys,
    translate,
    when,
)

from rayfold.llm.documents import filter_kept_rows
from rayfold.llm.frames import join_skewed_lookup, materialize
from rayfold.llm.warc_files import CHUNK_BYTES, write_archives
from rayfold.operators.joins import semi_join

# The standard WARC profile for identical-payload revisits, and the extension field that stores the page ID.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "X-Page-ID"


def build_page_chunks(
    pages: DataFrame, captured_at: datetime, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Build a chunk table with one record per page, using its UTF-8 encoded `html` as the payload.

    Among pages with identical payloads, the one with the largest `page_id` becomes a `response`. The rest become
    `revisit` records that refer to it and have no payload. Null IDs sort lowest, null HTML is treated as empty, and a
    null or empty URL becomes `about:blank`. Rows with the same ID, URL and payload are deduplicated, and empty input
    gives empty output. Payloads of any length are split into rows of `chunk_bytes`. Extra columns are ignored
    regardless of their names.
    """
    contents = pages.select(
        col("page_id").cast("bigint"),
        _target_uri(col("url").cast("string")).alias("uri"),
        nvl(col("html").cast("string"), lit("")).cast("binary").alias("payload"),
    )
    # Deduplicate on SHA-256 because SHA-1, the digest used by WARC, is vulnerable to crafted collisions.
    contents = contents.withColumns(
        {
            "sha256": sha2("payload", 256),
            "sha1": sha1("payload"),
            "payload_bytes": length("payload"),
        }
    ).withColumn("key", md5(to_json(struct("page_id", "uri", "sha256"))))

    captures = materialize(contents.drop("payload"), "captures")
    response_key = F.max(struct("page_id", "key"))["key"].alias("response_key")
    responses = (
        captures.groupBy("sha256")
        .agg(response_key, count("*").alias("n_pages"))
        .filter("n_pages > 1")
    )
    dedup_flags = join_skewed_lookup(
        captures, materialize(responses.drop("n_pages"), "responses"), "sha256", "left"
    )
    dedup_flags = dedup_flags.withColumn(
        "kept", nvl("response_key", "key") == col("key")
    )

    originals = filter_kept_rows(contents, col("key"), dedup_flags)
    revisits = (
        dedup_flags.filter("NOT kept")
        .drop("kept")
        .distinct()
        .withColumn("payload", lit(b""))
    )
    records = originals.unionByName(revisits, allowMissingColumns=True).withColumn(
        "http_header", _build_http_header()
    )
    last_chunk_no = greatest(ceil(length("payload") / chunk_bytes) - 1, lit(0))
    with_headers = records.withColumns(
        {
            "record_id": _record_id(col("key")),
            "headers": _build_warc_headers(captured_at),
        }
    )
    chunks = with_headers.withColumn(
        "chunk_no", explode(sequence(lit(0), last_chunk_no))
    )
    data = substring("payload", col("chunk_no") * chunk_bytes + 1, chunk_bytes)
    return chunks.select(
        "record_id", "chunk_no", "headers", "http_header", data.alias("data")
    )


def archive_pages(
    pages: DataFrame, folder: str, captured_at: datetime | None = None
) -> DataFrame:
    """Write the records from `build_page_chunks` and return the file list. `captured_at` defaults to now."""
    return write_archives(
        build_page_chunks(pages, captured_at or datetime.now(UTC)),
        folder,
        in_order=True,
    )


def list_pages(chunks: DataFrame) -> DataFrame:
    """Return one row per response or revisit in chunks read from archives, resolving each revisit to its response.

    The columns are `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` (a revisit's original
    page) and `is_intact`. Size and digest are computed from the bytes actually read, and are null for a revisit whose
    response is missing. A record is intact if the computed digest matches the one declared in its header.
    """
    headers = transform_keys("headers", lambda name, _: lower(name))
    last_chunks = chunks.filter("is_last").select(
        "record_id", "bytes_so_far", "digest_so_far", headers.alias("fields")
    )
    records = last_chunks.selectExpr(
        "record_id",
        f"try_cast(fields['{PAGE_ID_FIELD.lower()}'] AS bigint) AS page_id",
        "bytes_so_far AS payload_bytes",
        "digest_so_far AS payload_digest",
        "fields['warc-type'] AS record_type",
        "fields['warc-refers-to'] AS response_id",
        "fields['warc-payload-digest'] AS declared_digest",
    )
    records = materialize(records, "records")
    responses = records.filter("record_type = 'response'")
    payload_columns = ("payload_bytes", "payload_digest")
    revisits = records.filter("record_type = 'revisit'").drop(*payload_columns)
    originals = responses.selectExpr(
        "record_id AS response_id", "page_id AS refers_to", *payload_columns
    )
    revisited = materialize(
        semi_join(originals, revisits.select("response_id").distinct()).distinct(),
        "revisited",
    )
    pages = responses.unionByName(
        join_skewed_lookup(revisits, revisited, "response_id", "left"),
        allowMissingColumns=True,
    )
    is_intact = nvl(
        concat(lit("sha1:"), "payload_digest") == col("declared_digest"), lit(False)
    )
    return pages.select(
        "page_id",
        *payload_columns,
        "record_type",
        "refers_to",
        is_intact.alias("is_intact"),
    )


def _target_uri(url: Column) -> Column:
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return nvl(nullif(url, lit("")), lit("about:blank"))


def _record_id(key: Column) -> Column:
    """Format an MD5 hex digest as a name-based UUID."""
    return regexp_replace(
        key, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _hex_to_base32(hex_digest: Column) -> Column:
    """Convert a 160-bit hex digest to RFC 4648 base32, 40 bits at a time."""
    parts = (
        lpad(conv(substring(hex_digest, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    )
    return translate(
        concat(*parts),
        string.digits + string.ascii_uppercase[:22],
        string.ascii_uppercase + "234567",
    )


def _build_http_header() -> Column:
    template = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    return format_string(template, "payload_bytes").cast("binary")


def _build_warc_headers(captured_at: datetime) -> Column:
    is_revisit = isnotnull("response_key")
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(col("key")),
        "WARC-Date": lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": col("uri"),
        "WARC-Payload-Digest": concat(lit("sha1:"), _hex_to_base32(col("sha1"))),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(col("response_key")),
        "WARC-Truncated": when(is_revisit, "length"),
        PAGE_ID_FIELD: col("page_id").cast("string"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": (
            length("http_header").cast("bigint") + length("payload")
        ).cast("string"),
    }
    headers = map_from_arrays(lit(list(fields)), array(*fields.values()))
    return map_filter(headers, lambda _, value: value.isNotNull())
