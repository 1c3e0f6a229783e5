"""Web archives against a plain reading of the same pages."""

from __future__ import annotations

import gzip
import hashlib

import pytest

from impcast.llm import warc

# All pages are made up for these tests.
LONG = "<p>long</p>\r\n\r\n" * 1_300_000
SHARED = "<p>the same page</p>" * 10
PAGES = [
    (9, "http://a.example/9", SHARED, "x"), (4, "http://a.example/4", SHARED, "x"), (5, "http://a.example/5", SHARED, None),
    (1, "http://a.example/a b\r\nWARC-Type: metadata", "short", "x"), (2, None, "short", "x"), (3, "http://a.example/3", None, "x"),
    (6, "http://a.example/6", "", "x"), (7, "http://a.example/7", "WARC/1.1\r\n\r\n漢字é\r\n\r\n" * 20, "x"),
    (8, "http://a.example/8", LONG, "x"), (None, "http://a.example/n", SHARED, "x"), (10, "", "z" * 100, "x"),
    (11, "", "z" * 100, "x"), (12, "", "y" * 99, "x"), (13, "", "y" * 99, "x"),
]


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("warc"))
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string, digest string").repartition(3)
    warc.write_whole(warc.page_records(pages), f"{path}/whole")
    warc.normalise(spark, f"{path}/whole", f"{path}/single")
    return path


def _wanted() -> dict:
    first = {}
    for i, _, html, _ in PAGES:
        if i is not None and len((html or "").encode()) >= 100:
            first[html] = min(i, first.get(html, i))
    out = {}
    for i, _, html, _ in PAGES:
        data, to = (html or "").encode(), first.get(html)
        revisit = to is not None and to != i
        out[i] = (len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response", to if revisit else None)
    return out


@pytest.mark.parametrize("kind", ["whole", "single/sidecar=false"])
def test_archives_read_back(spark, archives, kind):
    records = warc.read_records(spark, f"{archives}/{kind}", payloads=True).where("type <> 'warcinfo'")
    records = records.withColumns({"page": warc.page_id(records.record_id), "to": warc.page_id(records.refers_to)}).collect()
    assert len(records) == len(PAGES)
    assert {r.page: (r.payload_bytes, r.payload_digest, r.type, r.to) for r in records} == _wanted()
    html = {i: (x or "").encode() for i, _, x, _ in PAGES}
    assert all(bytes(r.payload) == html[r.page] for r in records if r.type == "response")


def test_index_leads_to_single_records(spark, archives):
    entries = warc.read_index(spark, f"{archives}/single")
    found = warc.fetch(spark, f"{archives}/single", entries).collect()
    assert len(found) == len(PAGES)
    for r in found:
        record = gzip.decompress(bytes(r.member))
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        assert f"WARC-Record-ID: {r.record_id}\r\n".encode() in record[:1000]
        # One record each: what follows the header and its block is the end mark alone.
        head, _, rest = record.partition(b"\r\n\r\n")
        assert len(rest) == int(head.rpartition(b"Content-Length: ")[2]) + 4


def test_whole_archive_is_valid_gzip(archives, spark):
    files = spark.read.format("binaryFile").load(f"{archives}/single/sidecar=false").collect()
    assert sum(gzip.decompress(bytes(f.content)).count(b"WARC-Record-ID: ") for f in files) == len(PAGES)


def test_repeated_rows_are_all_responses(spark):
    pages = spark.createDataFrame([(3, "u", SHARED)] * 2 + [(5, "u", SHARED)], "page_id long, url string, html string")
    kinds = [r.record.split("WARC-Type: ")[1].split("\r\n")[0] for r in warc.page_records(pages).collect()]
    assert sorted(kinds) == ["response", "response", "revisit"]


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert warc.archived_pages(spark, str(tmp_path)).count() == 0


def test_damaged_payload_is_refused(spark, tmp_path):
    pages = spark.createDataFrame([(3, "u", "abc")], "page_id long, url string, html string")
    damaged = warc.page_records(pages).selectExpr("replace(record, '\r\n\r\nabc', '\r\n\r\nabd') AS record")
    warc.write_whole(damaged, f"{tmp_path}/whole")
    with pytest.raises(Exception, match="damaged"):
        warc.read_records(spark, f"{tmp_path}/whole").collect()
