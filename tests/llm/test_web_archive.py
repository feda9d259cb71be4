"""Web archives: exact round trips, also of odd rows, and searches by site."""

import gzip
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from heliotel.llm import web_archive
from heliotel.session import shared_dir

#: Made-up pages: shared, short, null and very long payloads, odd addresses, rows without an id.
LONG = "<p>shared by several pages</p>" * 9
PAGES = ([(k, f"https://www.site{k % 5}.example.org/{k}?q=1", LONG if k % 3 == 0 else f"<p>{k}</p>\r\n\r\n" * (k % 40)) for k in range(200)]
         + [(900, None, None), (901, "no scheme", ""), (902, "http://A.Example.net/with blank\r\nX: y\t", "é\0ü" * 60), (903, "x://", "z" * 20_000_000),
            (904, "http://example.net", "é\0ü" * 60), (None, "http://example.net/", LONG), (None, None, "only here, without an id" * 9)])


@pytest.mark.parametrize("entries", [3, 2_000])
def test_pages_return_from_the_archives(spark, tmp_path, entries, monkeypatch):
    monkeypatch.setattr(web_archive, "BLOCK_ENTRIES", entries)
    shared_dir(spark)
    pages = spark.createDataFrame([(*p, "own") for p in PAGES], "page_id long, url string, html string, record_type string").repartition(3)
    got = {(r["page_id"], r["payload_digest"]): tuple(r)[1:] for r in web_archive.archive_report(pages, str(tmp_path)).collect()}
    first, want = {}, {}
    for page_id, _, html in sorted(PAGES, key=lambda p: (p[0] is None, p[0] or 0)):
        data = (html or "").encode()
        held = first.setdefault(data, page_id) if len(data) >= 100 else page_id
        digest = sha256(data).hexdigest()
        want[page_id, digest] = (len(data), digest, "response" if held == page_id else "revisit", None if held == page_id else held)
    assert got == want

    content = b"".join(gzip.decompress(f.read_bytes()) for f in (tmp_path / "archives").glob("part*") if f.stat().st_size)
    assert content.count(b"WARC/1.1\r\nWARC-Type: ") == len(PAGES)
    site = web_archive.find(str(tmp_path / "index"), spark.createDataFrame([("org,example,site3,",), ("net,example)/",), (None,)], "site string"))
    records = web_archive.read_records(site).collect()
    assert sorted(r["page_id"] or "" for r in records) == [""] + sorted(str(k) for k in range(3, 200, 5))
    held = {str(p[0]): (p[2] or "").encode() for p in PAGES}
    assert all(bytes(r["payload"]) == held[r["page_id"]] for r in records if r["record_type"] == "response")


def test_repeated_pages_and_none(spark, tmp_path):
    shared_dir(spark)
    pages = spark.createDataFrame([(4, "http://a.example/", LONG)] * 2 + [(5, "http://a.example/", LONG)], "page_id int, url string, html string")
    got = web_archive.archive_report(pages, str(tmp_path / "a")).orderBy("page_id").collect()
    assert [(r["page_id"], r["record_type"], r["refers_to"]) for r in got] == [(4, "response", None)] * 2 + [(5, "revisit", 4)]
    assert web_archive.archive_report(pages.where(F.lit(False)), str(tmp_path / "b")).count() == 0
