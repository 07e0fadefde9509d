"""WARC archives: exact round trip, shared payloads and damaged files."""

import base64
import hashlib
import io
import struct

import zstandard

from hromada.llm.warc import DICTIONARY_FRAME, ArchiveWriter, make_record, read_archives, read_records, write_archives


def test_pages_round_trip(spark, scratch):
    html = [f"<p>page {i} é</p>" * (i % 50 + 1) for i in range(400)]
    rows = [(i, f"http://a.example/{i}\r\nX: y", h, 1) for i, h in enumerate(html)]
    rows += [(900, None, None, 1), (901, "u", "", 1), (902, "u", html[7], 1), (903, "u", html[7], 1), (904, "u", "big" * 10**6, 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, refers_to int").repartition(3)
    got = {r.page_id: r for r in read_archives(write_archives(pages, scratch)).collect()}
    assert len(got) == len(rows)
    first = {}
    for page_id, _, text, _ in rows:
        first.setdefault(text or "", page_id)
    for page_id, _, text, _ in rows:
        r, payload = got[page_id], (text or "").encode()
        refers = None if first[text or ""] == page_id else first[text or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.payload_bytes, r.payload_digest, r.refers_to, r.problem) == (len(payload), digest, refers, None)
        assert r.record_type == ("response" if refers is None else "revisit")
    assert read_archives(write_archives(pages.limit(0), scratch)).count() == 0


def _archive(records, samples=()):
    out = io.BytesIO()
    writer = ArchiveWriter(out, list(samples))
    for r in records:
        writer.write(r)
    return out.getvalue()


def test_damage_is_reported():
    samples = [f"<div class=x>{i * 7919} words {i}</div>".encode() * 9 for i in range(200)]
    good = [make_record(i, "u", s, None, "2024-01-01T00:00:00Z") for i, s in enumerate(samples)]
    data = _archive(good, samples)
    assert struct.unpack("<I", data[:4])[0] == DICTIONARY_FRAME
    found = list(read_records(io.BytesIO(data)))
    assert [r.payload for r in found] == samples and not any(r.problem for r in found)
    assert [r.problem for r in read_records(io.BytesIO(data[:-3]))] == [None] * 199 + ["broken frame"]
    assert [r.problem for r in read_records(io.BytesIO(data[:100]))] == ["broken frame"]
    bad = [good[0].replace(b"words", b"w0rds"), good[0][:-1], b"junk", b""]
    assert [r.problem for r in read_records(io.BytesIO(_archive(bad)))] == [
        "wrong digest", "wrong length", "no WARC header", "no WARC header"]
    size = struct.unpack("<I", data[4:8])[0]
    packed = zstandard.ZstdCompressor().compress(data[8:8 + size])
    again = struct.pack("<II", DICTIONARY_FRAME, len(packed)) + packed + data[8 + size:]
    assert [r.payload for r in read_records(io.BytesIO(again))] == samples


def test_missing_and_shared_page_ids(spark, scratch):
    big = 2**60
    rows = [(big + 1, "u", "same"), (big + 3, "u", "same"), (big + 3, "u", "other"), (None, "u", "same"), (None, "u", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    got = [(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in read_archives(write_archives(pages, scratch)).collect()]
    assert sorted(map(str, got)) == sorted(map(str, [
        (big + 1, 4, "response", None), (big + 3, 4, "revisit", big + 1), (big + 3, 5, "response", None),
        (None, 4, "response", None), (None, 0, "response", None)]))
