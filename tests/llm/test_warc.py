"""WARC archives: exact round trips, revisits, and files that other tools can read."""

import base64
import gzip
import hashlib

import pytest

from keyflow.llm import warc

PAGES = "page_id long, url string, html string, chunk string"


def pages(spark, rows):
    return spark.createDataFrame([(i, u, h, "x") for i, u, h in rows], PAGES)


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_payloads_come_back_in_chunks(spark, out_dir, monkeypatch):
    monkeypatch.setattr(warc, "CHUNK_BYTES", 1000)
    rows = [(1, "http://a/é b\r\nX: y", "é" * 2500), (2, None, None), (3, "u", ""), (4, "u", "same"), (9, "v", "same"),
            (5, "w", "x" * 1000), (6, "w", "a\r\n\r\nWARC/1.1\r\n"), (None, None, "no id")]
    found = warc.read_archives(warc.write_archives(pages(spark, rows), out_dir)).collect()
    payload, last = {}, {}
    for r in sorted(found, key=lambda r: r.chunk):
        payload[r.page_id] = payload.get(r.page_id, b"") + (r.payload or b"")
        last[r.page_id] = r if r["last"] else None
        assert len(r.payload or b"") <= 1000
    for i, _, html in rows:
        r = last[i]
        assert (r.payload_bytes, r.payload_digest) == (len((html or "").encode()), digest(html))
        if i in (2, 4):
            assert (r.record_type, r.refers_to) == ("revisit", {2: 3, 4: 9}[i])
        else:
            assert (r.record_type, r.refers_to, payload[i].decode()) == ("response", None, html or "")


def test_small_payloads_may_stay_and_repeated_rows_revisit(spark, out_dir):
    rows = [(1, "a", "long text"), (1, "a", "long text"), (2, "a", "s"), (3, "a", "s"), (1, "b", "long text")]
    found = warc.read_archives(warc.write_archives(pages(spark, rows), out_dir, min_revisit_bytes=5)).filter("last").collect()
    assert sorted((r.page_id, r.record_type, r.refers_to) for r in found if r.page_id > 1) == [(2, "response", None), (3, "response", None)]
    assert sorted((r.record_type, r.refers_to or 0) for r in found if r.page_id == 1) == [("response", 0), ("revisit", 1), ("revisit", 1)]
    assert len({r.record_id for r in found}) == 5


def test_archives_are_plain_warc_and_damage_is_noticed(spark, out_dir):
    files = warc.write_archives(pages(spark, [(1, "http://a/", "hello")]), out_dir)
    path = files.first().file
    text = gzip.open(path).read()
    assert text.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and text.endswith(b"\r\n\r\nhello\r\n\r\n")
    with open(path, "wb") as f:
        f.write(gzip.compress(text.replace(b"hello", b"jello")))
    with pytest.raises(Exception, match="has digest"):
        warc.read_archives(files).collect()


def test_no_pages(spark, out_dir):
    assert warc.read_archives(warc.write_archives(pages(spark, []), out_dir)).collect() == []
