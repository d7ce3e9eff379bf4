"""Pages through WARC archives and back."""

import gzip
import hashlib
import os

from pyspark.sql import functions as F

from vintage.llm import warc

LONG = "<p>" + "copied text " * 20 + "</p>"


def test_pages_read_back_with_copies_as_revisits(spark, scratch):
    # Made-up pages: copies, short copies, records within a page, line ends, missing values and repeated ids.
    pages = [
        (3, "http://a.example/3", LONG),
        (1, "http://a.example/1", LONG),
        (2, None, LONG),
        (None, "http://a.example/none", LONG),
        (4, "http://a.example/4\r\nX: y", "short"),
        (5, "http://a.example/WARC/5", "short"),
        (6, "", None),
        (7, "http://a.example/7", "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"),
        (8, "http://a.example/8", "ends with lines\r\n\r\n\r\n\r\n"),
        (9, "http://a.example/9", "é" * 200_000),
        (1, "http://a.example/1", LONG),
    ]
    rows = [(i, url, html, "x", "y") for i, url, html in pages]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, digest string, id string").repartition(3)
    folder = os.path.join(scratch, "archive")
    warc.write_archive(df, folder)
    found = warc.captures(warc.read_records(spark, folder))
    got = sorted(
        (
            (warc_id, r.type, refers, r.payload_bytes, r.payload_digest, None if r.payload is None else bytes(r.payload))
            for r, warc_id, refers in (
                (r, r.page, r.refers)
                for r in found.withColumns(
                    {"page": warc.page_id(F.col("record_id")).cast("long"), "refers": warc.page_id(F.col("refers_to")).cast("long")}
                ).collect()
            )
        ),
        key=repr,
    )
    expected = []
    for i, _, html in pages:
        payload = (html or "").encode()
        again = html == LONG and i != 1
        digest = hashlib.sha256(payload).hexdigest()
        expected.append((i, "revisit" if again else "response", 1 if again else None, len(payload), digest, None if again else payload))
    assert got == sorted(expected, key=repr)
    assert {len(r.concurrent) for r in found.collect()} == {2}
    assert {c.type for r in found.collect() for c in r.concurrent} == {"request", "metadata"}


def test_archives_of_other_writers(spark, scratch):
    def record(kind, id_, block, *headers):
        head = "\r\n".join(["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <{id_}>", *headers, f"Content-Length: {len(block)}"])
        return gzip.compress(head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n")

    http = "Content-Type: application/http; msgtype=response"
    body = bytes(range(256)) * 600  # not text in any encoding
    os.makedirs(os.path.join(scratch, "other"))
    with open(os.path.join(scratch, "other", "a.warc.gz"), "wb") as file:
        file.write(record("warcinfo", "urn:info", b"software: made up\r\n"))
        file.write(record("request", "urn:q", b"GET / HTTP/1.1\r\n\r\n", "Content-Type: application/http; msgtype=request"))
        # This response names its request, not the other way round.
        file.write(record("response", "urn:r", b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n" + body, http, "WARC-Concurrent-To: <urn:q>"))
        file.write(record("metadata", "urn:m", b"note: x", "WARC-Concurrent-To: <urn:r>"))
        file.write(record("response", "urn:alone", b"HTTP/1.1 204 No Content\r\n\r\n", http))
    got = {r.record_id: r for r in warc.captures(warc.read_records(spark, os.path.join(scratch, "other"))).collect()}
    assert set(got) == {"<urn:r>", "<urn:alone>"}
    assert bytes(got["<urn:r>"].payload) == body and got["<urn:r>"].http_headers == "HTTP/1.1 200 OK\r\nA: b"
    assert sorted(c.record_id for c in got["<urn:r>"].concurrent) == ["<urn:m>", "<urn:q>"]
    assert got["<urn:alone>"].payload_bytes == 0 and got["<urn:alone>"].concurrent == []


def test_no_pages(spark, scratch):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archive(empty, os.path.join(scratch, "none"))
    assert warc.captures(warc.read_records(spark, os.path.join(scratch, "none"))).count() == 0
