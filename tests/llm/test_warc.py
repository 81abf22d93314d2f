"""WARC archives: an exact round trip, and random access to each record of the files."""

import base64
import gzip
import hashlib
import urllib.parse

from fundlake.llm import queries, warc

SCHEMA = "page_id long, url string, html string, digest string, size int, first_id long"


def _pages() -> list[tuple]:
    texts = ["<p>one</p>", "<p>one</p>", None, "", "été\r\n\r\nWARC/1.1\r\n\r\n漢字", "x" * 3_000_000, "<p>one</p>", "\x1f\x8b\x00"]
    return [(9 - k, f"http://example.com/{k}\r\nWARC-Type: metadata" if k else None, t, "clash", 1, 2) for k, t in enumerate(texts)]


def test_pages_come_back_from_their_archives(spark, tmp_path):
    pages = _pages()
    spark.createDataFrame(pages, SCHEMA).repartition(3).write.parquet(str(tmp_path / "pages.parquet"))
    found = {r.page_id: r for r in queries.archived_pages(spark, str(tmp_path)).collect()}
    assert len(found) == len(pages)
    first = {}
    for i, _, html, *_ in sorted(pages):
        first.setdefault(html or "", i)
    for i, _, html, *_ in pages:
        data = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        refers_to = None if first[html or ""] == i else first[html or ""]
        assert found[i][:5] == (i, len(data), digest, "revisit" if refers_to else "response", refers_to)


def test_each_record_is_a_gzip_member_at_its_offset(spark):
    pages = spark.createDataFrame([*_pages(), (None, None, None, None, None, None), _pages()[0]], SCHEMA)
    records = warc.archive_pages(pages).collect()
    assert len(records) == 10
    ends = {}
    for r in sorted(records, key=lambda r: (r.archive, r.offset)):
        assert r.offset == ends.get(r.archive, 0)
        ends[r.archive] = r.offset + r.length
        with open(urllib.parse.urlparse(r.archive).path, "rb") as file:
            file.seek(r.offset)
            text = gzip.decompress(file.read(r.length))
        assert text.startswith(b"WARC/1.1\r\n") and text.endswith(b"\r\n\r\n") and r.record_id.encode() in text
        if r.payload is not None:
            assert bytes(r.payload) in text and len(r.payload) == r.payload_length


def test_small_payloads_are_not_compared(spark):
    rows = [(1, None, "abc", None, None, None), (2, None, "abc", None, None, None), (3, None, "abcd", None, None, None), (4, None, "abcd", None, None, None)]
    found = warc.archive_pages(spark.createDataFrame(rows, SCHEMA), least=4).collect()
    assert sorted((r.record_id, r.record_type) for r in found) == [
        ("<urn:page:1>", "response"), ("<urn:page:2>", "response"), ("<urn:page:3>", "response"), ("<urn:page:4>", "revisit")]


def test_no_pages(spark):
    assert warc.archive_pages(spark.createDataFrame([], SCHEMA)).count() == 0
