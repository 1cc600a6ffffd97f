"""Archives written, read back and assembled again."""

from __future__ import annotations

import gzip
import hashlib
import io

from ordermill.llm import warc


def test_round_trip(spark):
    long = "é<p>WARC/1.1\r\n\r\n" * 100
    rows = [(1, "http://a.example/?q=1 2", long), (2, "http://a.example/\r\nX: y", long), (9, None, long), (3, "u", "short"), (4, "u", "short"),
            (5, None, None), (6, "http://[bad/", ""), (None, "n", long), (None, "n", "alone"), (7, "u", "x" * 5_000_000), (3, "u", "short")]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, digest string")
    got = warc.archive_round_trip(spark, pages).collect()
    want = set()
    for page_id, _, html in rows:
        payload = (html or "").encode()
        revisit = html == long and page_id != 9
        want.add((page_id, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response", 9 if revisit else None))
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert warc.archive_round_trip(spark, pages.where("false")).count() == 0


def test_records_follow_the_format():
    data = b"".join(warc.capture_records(5, "http://a.example/p", b"body", "d" * 40, None, "2024-01-01T00:00:00Z"))
    plain = gzip.decompress(data)
    records = list(warc.read_archive(io.BytesIO(plain)))
    assert [h["warc-type"] for h, _ in records] == ["request", "response", "metadata"]
    assert records[0][0]["warc-concurrent-to"] == records[2][0]["warc-concurrent-to"] == records[1][0]["warc-record-id"]
    assert records[1][1].endswith(b"\r\n\r\nbody") and plain.endswith(b"\r\n\r\n")


def test_captures_with_missing_records(spark):
    rows = [("response", "a", None), ("request", "b", "a"), ("request", "c", "a"), ("metadata", "d", "gone"), ("warcinfo", "e", None)]
    records = spark.createDataFrame([(*r, None, None, None, 1, {}) for r in rows], warc.RECORDS)
    got = {r.capture_id: r for r in warc.assemble_captures(records).collect()}
    assert set(got) == {"a", "gone"}
    assert got["a"].request.record_id == "b" and got["a"].metadata is None
    assert got["gone"].response is None and got["gone"].metadata.record_id == "d"
