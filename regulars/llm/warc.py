"""Write and read WARC 1.1 archives with per-record compression.

Payloads are deduplicated: among pages with identical payloads, the one with the smallest id becomes
a `response` and the others become `revisit` records that refer to it. Finding duplicates shuffles
digests rather than payloads. Every archive ends with a `metadata` record holding its capture count.

Null HTML is written as an empty payload. A null or empty URL is written as `about:blank`;
whitespace and control characters in URLs are percent-encoded. Missing timestamps default to
`crawl_time`. A page with a null id is always a response, as are duplicate rows of a response. Empty
input produces no records.
"""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from regulars.errors import DataCheckError
from regulars.llm import binary_files, corpus, marks
from regulars.llm.batches import CHUNK_BYTES, Batches, iter_text_chunks
from regulars.operators.joins import join_dimension
from regulars.sources.scratch import materialise

ARCHIVE_BYTES = 1 << 24
SUFFIX = ".warc.gz"
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_HEADER_SEPARATOR = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_LEVEL = 3
_READ_BYTES = 1 << 14
_CAPTURE_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.timestamp("us", "UTC"),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    time_column: str | None = None,
    crawl_time: datetime = EPOCH,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one WARC record per page (`page_id`, `url`, `html`) to archives in a new folder.

    Payloads smaller than `min_revisit_bytes` are always stored in full. The writer rolls over to a
    new archive once the current one reaches or exceeds `archive_bytes`.
    """
    capture_time = F.col(time_column).cast("timestamp") if time_column else F.lit(None)
    captures = corpus.prepare_for_udf(pages).select(
        F.col("page_id").cast("bigint"),
        corpus.sanitise_text("url").alias("url"),
        F.unix_seconds(F.coalesce(capture_time, F.lit(crawl_time))).alias("seconds"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    )
    keyed_captures = captures.withColumn(
        "row_key", F.expr("struct(page_id, xxhash64(payload) AS hash)")
    )
    revisits = _find_revisits(
        keyed_captures.where(F.length("payload") >= min_revisit_bytes)
    )
    crawl_epoch_seconds = int(crawl_time.timestamp())

    def build_archives(batches: Batches) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for chunk in iter_text_chunks(batches, "payload"):
            for capture in chunk.to_pylist():
                records.append(_build_capture_record(capture))
                buffered_bytes += len(records[-1])
                if buffered_bytes >= archive_bytes:
                    yield _build_archive_row(records, crawl_epoch_seconds)
                    records, buffered_bytes = [], 0
        if records:
            yield _build_archive_row(records, crawl_epoch_seconds)

    flagged_captures = marks.join_flags(keyed_captures, revisits, "left").drop(
        "row_key"
    )
    binary_files.write_files(
        flagged_captures.mapInArrow(build_archives, "content binary"), folder, SUFFIX
    )


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read one row per response or revisit, including its `offset` and `length` within the file.

    The digest of every response is recomputed and verified. A revisit has the digest and size of
    the full payload, a null `payload`, and the page id of the original response in `refers_to`.
    """
    schema = (
        _CAPTURE_SCHEMA
        if payloads
        else _CAPTURE_SCHEMA.remove(_CAPTURE_SCHEMA.get_field_index("payload"))
    )

    def parse_archives(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, content in zip(
                batch["file_name"].to_pylist(), batch["content"]
            ):
                rows = []
                for offset, length, record in _iter_gzip_members(
                    memoryview(content.as_buffer()), file_name
                ):
                    if capture := _parse_capture(record):
                        rows.append(
                            dict(
                                capture,
                                file_name=file_name,
                                offset=offset,
                                length=length,
                            )
                        )
                    if rows and offset - rows[0]["offset"] >= CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    archives = binary_files.read_files(spark, folder, f"*{SUFFIX}")
    return archives.mapInArrow(parse_archives, from_arrow_schema(schema))


def _find_revisits(keyed_captures: DataFrame) -> DataFrame:
    """Map the `row_key` of each duplicate capture to the `original` that it revisits.

    Payloads are compared by SHA-256, since SHA-1 collisions can be crafted.
    """
    hashed_captures = keyed_captures.where("page_id IS NOT NULL").withColumn(
        "digest", F.unhex(F.sha2("payload", 256))
    )
    digests = materialise(hashed_captures.drop("payload"), "digests")
    originals = (
        digests.groupBy("digest")
        .agg(
            F.expr("min(struct(page_id, url, seconds)) AS original"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    duplicates = join_dimension(
        digests, materialise(originals, "originals"), "digest", "page_id", "inner"
    )
    revisits = duplicates.where("page_id > original.page_id").select(
        "row_key", "original"
    )
    return materialise(revisits.distinct(), "revisits")


def _build_capture_record(capture: dict[str, Any]) -> bytes:
    payload = capture["payload"]
    original = capture["original"]
    digest = _sha1(payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _capture_id(capture, digest),
        "WARC-Date": _format_warc_date(capture["seconds"]),
        "WARC-Target-URI": _escape_uri(capture["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": capture["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _capture_id(original, digest),
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": _format_warc_date(original["seconds"]),
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    return _record(
        headers,
        _HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
        + (b"" if original else payload),
    )


def _build_archive_row(records: list[bytes], epoch_seconds: int) -> pa.RecordBatch:
    """Concatenate the records and a trailing metadata record into a single-row batch.

    A gzip member ends with the high byte of its uncompressed size, which is zero for a small final
    record.
    """
    body = b"".join(records)
    headers = {
        "WARC-Type": "metadata",
        "WARC-Record-ID": _record_id(_sha1(body)),
        "WARC-Date": _format_warc_date(epoch_seconds),
        "Content-Type": "application/warc-fields",
    }
    metadata_record = _record(headers, f"captures: {len(records)}\r\n".encode())
    return pa.record_batch({"content": [body + metadata_record]})


def _record(headers: dict[str, Any], block: bytes) -> bytes:
    lines = (
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    header_bytes = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}".encode()
    return zlib.compress(
        header_bytes + _HEADER_SEPARATOR + block + _HEADER_SEPARATOR,
        _GZIP_LEVEL,
        _GZIP_WBITS,
    )


def _capture_id(capture: dict[str, Any], digest: str) -> str:
    return _record_id(
        f"{capture['page_id']} {capture['seconds']} {digest} {capture['url']}"
    )


def _record_id(name: str) -> str:
    """Derive a deterministic id from content, so that a retried task writes the same records."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_warc_date(epoch_seconds: int) -> str:
    return datetime.fromtimestamp(epoch_seconds, UTC).isoformat().replace("+00:00", "Z")


def _escape_uri(url: str) -> str:
    return (
        re.sub(r"[\s\x00-\x1f\x7f]", lambda match: quote(match[0]), url)
        or "about:blank"
    )


def _sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _iter_gzip_members(
    content: memoryview, file_name: str
) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset = 0
    while offset < len(content):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        position = offset
        while not decompressor.eof:
            if position == len(content):
                raise DataCheckError(
                    f"{file_name} ends inside the record at offset {offset}"
                )
            compressed = content[position : position + _READ_BYTES]
            parts.append(decompressor.decompress(compressed))
            position += len(compressed) - len(decompressor.unused_data)
        yield offset, position - offset, b"".join(parts)
        offset = position


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = message.partition(_HEADER_SEPARATOR)
    lines = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _parse_capture(record: bytes) -> dict[str, Any] | None:
    headers, body = _split_headers(record)
    if headers.get("warc-type") not in ("response", "revisit"):
        return None
    http_headers, payload = _split_headers(body[: int(headers["content-length"])])
    algorithm, _, expected_digest = headers.get("warc-payload-digest", "").partition(
        ":"
    )
    if headers["warc-type"] == "revisit":
        digest = expected_digest
        size = _parse_optional_int(http_headers.get("content-length"))
        payload = None
    else:
        digest, size = _sha1(payload), len(payload)
        if algorithm == "sha1" and expected_digest != digest:
            raise DataCheckError(
                f"the payload of {headers['warc-record-id']} is damaged"
            )
    return {
        "page_id": _parse_optional_int(headers.get("warc-page-id")),
        "url": headers["warc-target-uri"],
        "captured_at": datetime.fromisoformat(headers["warc-date"]),
        "record_type": headers["warc-type"],
        "refers_to": _parse_optional_int(headers.get("warc-refers-to-page-id")),
        "payload_digest": digest,
        "payload_bytes": size,
        "payload": payload,
    }


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
