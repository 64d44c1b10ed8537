"""Archives give back what was written, equal payloads are stored once, and foreign and damaged files are told apart.

All pages are made up for these tests.
"""

from __future__ import annotations

import gzip
import os
from base64 import b32encode
from hashlib import sha1

import pytest

from cadenza.llm import warc

SCHEMA = "page_id long, url string, html string, row string, chunk long, sha string"
LONG = "<p>é🙂</p>\r\n\r\nWARC/1.1\r\n" * 40_000


@pytest.fixture(scope="module")
def pages():
    html = {1: "<p>a</p>", 2: None, 3: "", 4: LONG, 5: "<p>a</p>", 6: LONG, 7: "x" * warc.CHUNK, 8: "x" * (warc.CHUNK + 1), -9: "only"}
    rows = [(i, f"http://example.org/a b/{i}" if i % 2 else None, text) for i, text in html.items()]
    rows += [(i, None, "copied") for i in range(100, 160)]
    rows += [(1, None, "<p>a</p>"), (5, None, LONG), (None, None, "copied"), (None, None, None)]
    return [(*row, "clash", 7, "clash") for row in rows]


def _digest(data: bytes) -> str:
    return b32encode(sha1(data).digest()).decode()


def _read(spark, folder, **options):
    return warc.read_archives(spark, folder, **options).collect()


@pytest.mark.parametrize("least_bytes", [0, 7])
def test_archives_give_back_every_payload(spark, scratch, pages, least_bytes):
    folder = f"{scratch}/warc"
    warc.write_archives(spark.createDataFrame(pages, SCHEMA).repartition(3), folder, least_bytes)
    first, expected = {}, []
    payloads = [(page[0], (page[2] or "").encode()) for page in pages]
    for number, data in sorted(p for p in payloads if p[0] is not None and len(p[1]) >= least_bytes):
        first.setdefault(data, number)
    for number, data in payloads:
        at = first.get(data, number) if number is not None else None
        revisit = at != number
        expected.append((f"urn:page:{'' if number is None else number}", "revisit" if revisit else "response", f"urn:page:{at}" if revisit else None, len(data), _digest(data)))
    last = _read(spark, folder, with_data=False)
    found = [(r.record_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in last]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    chunks: dict[str, list] = {}
    for row in _read(spark, folder):
        if row.record_type == "response" and row.record_id != "urn:page:" and row.record_id not in ("urn:page:1", "urn:page:5"):
            chunks.setdefault(row.record_id, []).append(row)
    for name, rows in chunks.items():
        rows.sort(key=lambda r: r.chunk)
        data, so_far = dict(payloads)[int(name[9:])], b""
        for number, row in enumerate(rows):
            so_far += bytes(row.data)
            assert len(row.data) <= warc.CHUNK and row.chunk == number and row.last == (number == len(rows) - 1)
            assert (row.payload_bytes, row.payload_digest) == (len(so_far), _digest(so_far))
        assert so_far == data


def test_no_pages_make_no_records(spark, scratch):
    warc.write_archives(spark.createDataFrame([], SCHEMA), f"{scratch}/warc")
    assert _read(spark, f"{scratch}/warc") == []


def _foreign(kind: str, block: bytes, more: str = "") -> bytes:
    return f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:{kind}>\r\n{more}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def test_gzipped_archives_of_other_writers(spark, scratch):
    records = [_foreign("warcinfo", b"software: other\r\n"), _foreign("resource", b"plain"), _foreign("metadata", b"x"), _foreign("revisit", b"")]
    os.mkdir(f"{scratch}/in")
    with open(f"{scratch}/in/a.warc.gz", "wb") as file:
        file.write(b"".join(map(gzip.compress, records)))
    found = {r.record_type: (bytes(r.data), r.payload_bytes) for r in _read(spark, scratch)}
    assert found == {"resource": (b"plain", 5), "revisit": (b"", None)}


def test_a_cut_archive_is_an_error(spark, scratch):
    with open(f"{scratch}/a.warc", "wb") as file:
        file.write(_foreign("response", b"0123456789")[:-9])
    with pytest.raises(Exception, match="cut short"):
        _read(spark, scratch)
