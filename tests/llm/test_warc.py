"""Tests for reading and writing WARC archives. All records, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib

import pytest
from pyspark.sql import datasource
from pyspark.sql.functions import col

from fare_engine.llm.warc import records
from fare_engine.llm.warc.pages import archive_pages, read_pages
from fare_engine.llm.warc.source import WarcDataSource, read_warc, write_warc
from tests.comparing import assert_same_rows
from tests.llm.corpora import physical_plan, table, with_extra_columns

HTTP = "Content-Type: application/http; msgtype=response"


def record(record_type: str, block: bytes, *headers: str) -> bytes:
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        *headers,
        f"Content-Length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def chunked_gzip_response(payload: bytes) -> bytes:
    body = gzip.compress(payload)
    chunks = b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in (body[:5], body[5:], b"")
    )
    return (
        b"HTTP/1.1 404 Not Found\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n\r\n"
        + chunks
    )


CRAWL = [
    record("warcinfo", b"software: made up", "X-Note: folded", " over lines"),
    record(
        "response",
        b"HTTP/1.1 200 OK\r\n\r\nplain",
        HTTP,
        "WARC-Target-URI: http://a.invalid/",
    ),
    record(
        "response",
        chunked_gzip_response(b"encoded"),
        HTTP,
        "WARC-Target-URI: http://b.invalid/",
    ),
    record(
        "resource",
        record("response", b"quoted"),
        "WARC-Target-URI: http://a.invalid/archive",
    ),
]


@pytest.fixture
def crawl(tmp_path):
    crawl_dir = tmp_path / "crawl"
    (crawl_dir / "deeper").mkdir(parents=True)
    (crawl_dir / "plain.warc").write_bytes(b"".join(CRAWL[:2]))
    (crawl_dir / "deeper" / "packed.warc.gz").write_bytes(
        b"".join(map(gzip.compress, CRAWL[2:]))
    )
    (crawl_dir / "unfinished.warc.gz.draft").write_bytes(b"left by a lost task")
    return crawl_dir


def make_reader(input_dir, **options):
    return WarcDataSource({"path": str(input_dir), **options}).reader(None)


def read_rows(reader) -> list[dict]:
    return [
        row
        for partition in reader.partitions()
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]


def pages(spark, rows):
    return table(spark, rows, "page_id bigint, url string, html string")


def test_external_archives_decode_and_round_trip(spark, crawl, tmp_path):
    write_warc(
        read_warc(spark, str(crawl)),
        str(tmp_path / "copy"),
        compress=False,
        file_bytes=1,
    )
    assert len(list((tmp_path / "copy").glob("*.warc"))) == len(CRAWL)
    assert_same_rows(
        read_warc(spark, f"file://{tmp_path}/copy").select(
            "record_type", "http_status", "payload", "headers.x-note"
        ),
        [
            ("warcinfo", None, b"software: made up", "folded over lines"),
            ("response", 200, b"plain", None),
            ("response", 404, b"encoded", None),
            ("resource", None, record("response", b"quoted"), None),
        ],
    )


def test_header_filter_pushdown_follows_sql_null_semantics(spark, crawl):
    predicate = col("record_type").isin("warcinfo", "response") & ~col(
        "target_uri"
    ).startswith("http://b.")
    filtered_df = read_warc(
        spark, str(crawl), predicate & (col("content_length") > 3), payloads=False
    )
    assert "StartsWith" not in physical_plan(filtered_df).partition("BatchScan")[0]
    assert "payload" not in filtered_df.columns
    assert [row.target_uri for row in filtered_df.collect()] == ["http://a.invalid/"]


def test_skips_decoding_filtered_or_disabled_payloads(crawl, monkeypatch):
    decode_calls = []
    original_content = records.WarcRecord.content
    monkeypatch.setattr(
        records.WarcRecord,
        "content",
        lambda self: decode_calls.append(self.headers) or original_content(self),
    )
    reader = make_reader(crawl, pushFilters="true")
    payload_filter = datasource.IsNotNull(("payload",))
    assert reader.pushFilters(
        [datasource.EqualTo(("record_type",), "resource"), payload_filter]
    ) == [payload_filter]
    assert len(read_rows(reader)) == len(decode_calls) == 1
    assert (
        len(read_rows(make_reader(crawl, payloads="false"))) == len(CRAWL)
        and len(decode_calls) == 1
    )


def test_small_files_share_partitions(tmp_path):
    for index in range(12):
        (tmp_path / f"{index}.warc").write_bytes(CRAWL[0])
    assert len(make_reader(tmp_path).partitions()) == 1
    assert len(make_reader(tmp_path, minPartitions=3).partitions()) == 3
    assert (
        len(make_reader(tmp_path, partitionBytes=2 * len(CRAWL[0])).partitions()) == 6
    )


@pytest.mark.parametrize("payloads", ["true", "false"])
@pytest.mark.parametrize(
    "damage", [CRAWL[1][:-8], b"not a record\r\n", b"WARC/1.0\r\n\r\n"]
)
def test_corrupt_file_raises_unless_skip_corrupt_is_enabled(tmp_path, damage, payloads):
    (tmp_path / "damaged.warc").write_bytes(CRAWL[0] + damage)
    with pytest.raises(records.CorruptArchiveError, match="damaged.warc"):
        read_rows(make_reader(tmp_path, payloads=payloads))
    assert (
        read_rows(make_reader(tmp_path, payloads=payloads, skipCorrupt="true"))[0][
            "record_type"
        ]
        == "warcinfo"
    )


def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path):
    long_page = "<p>é🛫</p>" * 300_000
    warc_like_page = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
    rows_with_original_ids = [
        ((1, "http://a.invalid/", long_page), 9),
        ((9, None, long_page), None),
        ((9, None, long_page), None),
        ((None, "", long_page), 9),
        ((2, "http://a.invalid/\r\nWARC-Type: metadata", warc_like_page), None),
        ((3, None, None), None),
        ((4, None, ""), None),
        ((5, None, "ab"), 6),
        ((6, None, "ab"), None),
    ]
    pages_df = with_extra_columns(
        pages(spark, [row for row, _ in rows_with_original_ids]),
        "payload",
        "sha1",
        "record_type",
    )
    archive_pages(pages_df, str(tmp_path / "archives"), min_revisit_bytes=2)
    expected = []
    for (page_id, _, html), original_id in rows_with_original_ids:
        payload = (html or "").encode()
        record_type, stored_payload = (
            ("revisit", None) if original_id else ("response", payload)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (page_id, record_type, original_id, stored_payload, len(payload), digest)
        )
    assert_same_rows(
        read_pages(spark, str(tmp_path / "archives")).drop("url"), expected
    )


def test_empty_input_writes_empty_archive(spark, tmp_path):
    archive_pages(pages(spark, []), str(tmp_path / "100% été"))
    assert (tmp_path / "100% été").is_dir()
    assert read_pages(spark, str(tmp_path / "100% été")).collect() == []


@pytest.mark.parametrize(
    ("where", "count"), [(None, 4), ("record_type <> 'resource'", 3)]
)
def test_downstream_filters_do_not_leak_between_queries_on_same_dataframe(
    spark, crawl, where, count
):
    records_df = read_warc(spark, str(crawl), where)
    union_df = records_df.where("record_type = 'warcinfo'").union(
        records_df.where("record_type = 'response'")
    )
    assert sorted(row.record_type for row in union_df.collect()) == [
        "response",
        "response",
        "warcinfo",
    ]
    assert records_df.count() == count
