import base64
import gzip
import hashlib
import random
from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from regulars.llm import jobs, warc
from regulars.llm.capture_index import build_capture_index, merge_runs, url_key
from regulars.sources.local import local_frame
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    generate_text,
    with_clashing_columns,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"
CAPTURES_SCHEMA = (
    "url string, captured_at timestamp, page_id bigint, file_name string, offset bigint"
)
NOON = datetime(2020, 1, 1, 12, tzinfo=UTC)
# Synthetic pages; one payload mimics a WARC record and one URL attempts header injection.
ROWS = [
    *((n, f"http://example.org/{n}", text) for n, text in enumerate(EDGE_CASE_TEXTS)),
    (20, None, "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (21, "http://example.org/é\r\nWARC-Type: revisit", "short"),
    (22, "", "short"),
    (22, "", "short"),
    (None, "http://example.org/", "short"),
    *(
        (100 + n, "http://example.org/hot", generate_text(n % 7, 50))
        for n in range(200)
    ),
]


def expected_records(rows, min_revisit_bytes=0):
    rows_with_id = sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    )
    min_id_by_html = {html or "": page_id for page_id, _, html in rows_with_id}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        is_revisit = (
            page_id not in (None, min_id_by_html[html or ""])
            and len(payload) >= min_revisit_bytes
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("revisit", min_id_by_html[html or ""])
            if is_revisit
            else ("response", None)
        )
        yield page_id, len(payload), digest, *type_and_ref, (
            None if is_revisit else payload
        )


@pytest.mark.parametrize("min_revisit_bytes", [0, 6])
def test_edge_case_pages_round_trip(spark, tmp_path, min_revisit_bytes):
    pages_df = with_clashing_columns(local_frame(spark, ROWS, PAGES_SCHEMA))
    archive_dir = tmp_path / "warc"
    warc.write_archives(
        pages_df,
        str(archive_dir),
        min_revisit_bytes=min_revisit_bytes,
        archive_bytes=4_000,
    )
    captures_df = warc.read_archives(spark, str(archive_dir))
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    ]
    assert sorted_rows(captures_df.select(columns)) == sorted_rows(
        expected_records(ROWS, min_revisit_bytes)
    )

    headers = []
    for row in captures_df.collect():
        gzip_member = (archive_dir / row.file_name).read_bytes()[
            row.offset : row.offset + row.length
        ]
        header, _, block = gzip.decompress(gzip_member).partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        headers.append(dict(line.split(": ", 1) for line in lines))
        assert (
            version == "WARC/1.1"
            and block[int(headers[-1]["Content-Length"]) :] == b"\r\n\r\n"
        )
    response_ids = {
        header["WARC-Record-ID"]
        for header in headers
        if header["WARC-Type"] == "response"
    }
    assert {
        header["WARC-Refers-To"]
        for header in headers
        if header["WARC-Type"] == "revisit"
    } <= response_ids


def test_preserves_timestamps_and_detects_corruption(spark, tmp_path):
    rows = [
        (1, "http://example.org/", "first", NOON),
        (2, "http://example.org/", "second", None),
    ]
    pages_df = local_frame(spark, rows, f"{PAGES_SCHEMA}, fetched timestamp").coalesce(
        1
    )
    warc.write_archives(
        pages_df, str(tmp_path / "warc"), "fetched", NOON - timedelta(days=1)
    )
    index_df = build_capture_index(warc.read_archives(spark, str(tmp_path / "warc")))
    timestamps_df = index_df.select(
        "page_id", "capture_no", F.unix_seconds("captured_at")
    )
    assert sorted_rows(timestamps_df) == [
        (1, 2, NOON.timestamp()),
        (2, 1, NOON.timestamp() - 86_400),
    ]

    # Write a deliberately corrupted copy of the archive.
    (archive_path,) = (tmp_path / "warc").glob("*.warc.gz")
    corrupted_bytes = gzip.decompress(archive_path.read_bytes()).replace(
        b"first", b"fir5t"
    )
    (tmp_path / "damaged").mkdir()
    (tmp_path / "damaged" / "a.warc.gz").write_bytes(gzip.compress(corrupted_bytes))
    with pytest.raises(PythonException, match="damaged"):
        warc.read_archives(spark, str(tmp_path / "damaged")).collect()


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 20)).map(sorted)))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(merge_runs(runs)) == sorted(item for run in runs for item in run)


def test_equivalent_urls_normalise_to_same_key(spark):
    expected_keys = {
        "HTTPS://user@WWW.Example.com:443/A?z=1&b=2#top": "com,example)/a?b=2&z=1",
        "http://example.com/a?b=2&z=1": "com,example)/a?b=2&z=1",
        "http://m.example.com:8080": "com,example,m:8080)/",
        None: "",
    }
    urls_df = local_frame(spark, zip(expected_keys), "url string")
    assert dict(urls_df.select("url", url_key(F.col("url"))).collect()) == expected_keys


def test_capture_numbering_continues_across_range_partitions(spark):
    rng = random.Random(3)
    urls = [
        None,
        *["http://example.org/hot"] * 30,
        *(f"http://example.org/{letter}x" for letter in "agz" * 9),
    ]
    timestamps = [None, *(NOON + timedelta(hours=n) for n in range(20))]
    rows = [
        (
            rng.choice(urls),
            rng.choice(timestamps),
            rng.choice([None, 1, 2]),
            f"f{n % 5}",
            n,
        )
        for n in range(900)
    ]
    captures_df = with_clashing_columns(
        local_frame(spark, rows, CAPTURES_SCHEMA).repartition(5)
    )
    index_rows = (
        build_capture_index(captures_df, captures_per_range=60)
        .orderBy("position")
        .collect()
    )

    sort_keys = (url_key(F.col("url")), "captured_at", "page_id", "file_name", "offset")
    assert [row.offset for row in index_rows] == [
        row.offset for row in captures_df.orderBy(*sort_keys).collect()
    ]
    capture_counts = Counter()
    for position, row in enumerate(index_rows):
        capture_counts[row.url_key] += 1
        assert (row.position, row.capture_no) == (position, capture_counts[row.url_key])


def test_empty_input_returns_no_rows(spark, tmp_path):
    warc.write_archives(local_frame(spark, [], PAGES_SCHEMA), str(tmp_path / "warc"))
    assert (
        build_capture_index(warc.read_archives(spark, str(tmp_path / "warc"))).count()
        == 0
    )


def test_job_returns_every_page(spark, corpus_dir, no_broadcasts):
    expected = expected_records(jobs.read(spark, corpus_dir, "pages").collect())
    actual = jobs.archive_pages(spark, corpus_dir).collect()
    assert sorted_rows(row[:5] for row in actual) == sorted_rows(
        row[:5] for row in expected
    )
