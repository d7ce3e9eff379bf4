"""Web archives in WARC format: pages to compressed archives, and archives to captures.

A capture is stored as several records that name each other through ``WARC-Concurrent-To``: the
request, the response and metadata about them. :func:`write_archive` writes all three for every page.
:func:`read_records` reads records from any gzip-compressed WARC files, and :func:`captures` joins
those of one transaction into one nested row.

Equal payloads are stored once: later ones become ``revisit`` records, which hold the HTTP headers and
the digest of the payload but not the payload itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vintage.llm.bitmaps import key_filter, passes

#: Payloads shorter than this are always stored: a reference would take more room.
LEAST_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID_PREFIX = "urn:page:"
_END = "\r\n\r\n"
#: What every record begins with. Archives are cut here; a header or payload may hold it too. Spark's line
#: reader can miss a separator whose beginning occurs in it again, such as one that starts with line ends.
_BEGIN = "WARC/"
_COLUMNS = {
    "record_id": "string",
    "type": "string",
    "target_uri": "string",
    "date": "string",
    "concurrent_to": "array<string>",
    "refers_to": "string",
    "payload_digest": "string",
    "http_headers": "string",
    "payload": "binary",
}


def _record_id(id_: Column, kind: str) -> Column:
    return F.concat(F.lit(f"<{_ID_PREFIX}{kind}:"), F.url_encode(F.coalesce(id_.cast("string"), F.lit(""))), F.lit(">"))


def page_id(record_id: Column) -> Column:
    """The id of the page whose record :func:`write_archive` named ``record_id``, as text; null without one."""
    return F.nullif(F.url_decode(F.regexp_extract(record_id, rf"{_ID_PREFIX}\w+:([^>]*)", 1)), F.lit(""))


def _record(kind: Column | str, id_: Column, headers: list[tuple[str, Column]], block: Column) -> Column:
    """One record as text. Headers whose value is null are left out."""
    named = [("WARC-Type", F.lit(kind) if isinstance(kind, str) else kind), ("WARC-Record-ID", id_), *headers]
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in named]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, length), F.lit(_END), block)


def _with_first_copy(pages: DataFrame) -> DataFrame:
    """``pages`` (id, url, html, digest) with ``first``: the smallest id of several equal payloads."""
    is_long = F.octet_length("html") >= LEAST_REVISIT_BYTES
    repeated = (
        pages.filter(is_long)
        .groupBy("digest")
        .agg(F.min("id").alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
        .select("digest", "first")
        .checkpoint()
    )
    # Only pages that may have copies travel to the join.
    sieved = passes(pages, [F.col("digest")], key_filter(repeated.select("digest")), "again")
    joined = sieved.filter("again").join(repeated, "digest", "left")
    alone = sieved.filter("not again").withColumn("first", F.lit(None).cast(pages.schema["id"].dataType))
    return joined.select("id", "url", "html", "digest", "first").unionByName(
        alone.select("id", "url", "html", "digest", "first")
    )


def write_archive(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    captured_at: str = "2000-01-01T00:00:00Z",
) -> None:
    """Write request, response and metadata records of every page to new archives in folder ``path``.

    The payload is the page's HTML in UTF-8; null reads as empty. Of equal payloads with at least
    :data:`LEAST_REVISIT_BYTES` bytes the page with the smallest id is stored as ``response``, the others as
    ``revisit`` of it. Pages that repeat the smallest id are responses each; pages without an id are
    revisits when a copy has one. A null address leaves the header out.
    """
    rows = pages.select(
        F.col(id_col).alias("id"),
        # What would end a header line or an address is escaped.
        F.regexp_replace(F.regexp_replace(url_col, "\r", "%0D"), "\n", "%0A").alias("url"),
        F.coalesce(F.col(html_col), F.lit("")).alias("html"),
    ).withColumn("digest", F.sha2("html", 256))
    rows = _with_first_copy(rows).withColumn("again", F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("id")))
    shared = [("WARC-Date", F.lit(captured_at)), ("WARC-Target-URI", F.col("url"))]
    main_id = _record_id(F.col("id"), "response")
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("html").cast("string"),
        F.lit(_END),
    )
    only_again = lambda value: F.when(F.col("again"), value)
    response = _record(
        F.when(F.col("again"), "revisit").otherwise("response"),
        main_id,
        [
            *shared,
            ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
            ("WARC-Refers-To", only_again(_record_id(F.col("first"), "response"))),
            ("WARC-Profile", only_again(F.lit(REVISIT_PROFILE))),
            ("Content-Type", F.lit("application/http; msgtype=response")),
        ],
        F.concat(http, F.when(F.col("again"), "").otherwise(F.col("html"))),
    )
    request = _record(
        "request",
        _record_id(F.col("id"), "request"),
        [*shared, ("WARC-Concurrent-To", main_id), ("Content-Type", F.lit("application/http; msgtype=request"))],
        F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(f" HTTP/1.1{_END}")),
    )
    metadata = _record(
        "metadata",
        _record_id(F.col("id"), "metadata"),
        [*shared, ("WARC-Concurrent-To", main_id), ("Content-Type", F.lit("application/warc-fields"))],
        F.concat(F.lit("charset: utf-8\r\ncharacters: "), F.length("html").cast("string"), F.lit("\r\n")),
    )
    texts = rows.select(F.concat_ws(_END, request, response, metadata).alias("value"))
    texts.write.option("lineSep", _END).option("compression", "gzip").text(path)


def parse_record(record: bytes) -> tuple[dict[str, list[str]], bytes, int]:
    """Headers by lower-case name, the block as far as it is there, and its full length."""
    head, _, block = record.partition(_END.encode())
    headers: dict[str, list[str]] = {}
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        headers.setdefault(name.strip().lower(), []).append(value.strip())
    length = headers.get("content-length", ["0"])[0]
    return headers, block, int(length) if length.isdecimal() else 0


def _row(headers: dict[str, list[str]], block: bytes) -> dict:
    one = lambda name: headers.get(name, [None])[0]
    is_http = (one("content-type") or "").startswith("application/http")
    http, _, payload = block.partition(_END.encode()) if is_http else (None, b"", block)
    return {
        "record_id": one("warc-record-id"),
        "type": one("warc-type"),
        "target_uri": one("warc-target-uri"),
        "date": one("warc-date"),
        "concurrent_to": headers.get("warc-concurrent-to", []),
        "refers_to": one("warc-refers-to"),
        "payload_digest": one("warc-payload-digest"),
        "http_headers": None if http is None else http.decode("utf-8", "replace"),
        "payload": None if one("warc-type") == "revisit" else payload,
    }


def joined_records(pieces: Iterator[tuple[int, bytes]]) -> Iterator[dict]:
    """The records of archives that were cut at every :data:`_BEGIN`.

    ``pieces`` are (file, bytes) in the order of the files. As headers and payloads may hold the same
    bytes, a record takes pieces until it has the length that its header states. One that a file ends within
    is returned as far as it goes.
    """
    end = _END.encode()
    # How much of the block is still to come; None within the header.
    file, held, missing = None, [], None

    def finished() -> Iterator[dict]:
        record = b"".join(held)
        if end in record:
            headers, block, length = parse_record(record)
            yield _row(headers, block[:length])

    for source, piece in pieces:
        if source == file and (missing is None or missing > 0):
            held.append(_BEGIN.encode() + piece)
        else:
            yield from finished()
            file, held, missing = source, [piece], None
        if missing is not None:
            missing -= len(held[-1])
        elif end in (record := b"".join(held)):
            _, block, length = parse_record(record)
            missing = length - len(block)
    yield from finished()


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the gzip-compressed WARC files in ``path``.

    Columns: record_id, type, target_uri, date, concurrent_to, refers_to, payload_digest, http_headers and
    payload (null for revisits). Every file is read as a stream by one task, which holds one record at a time.
    """
    text = pa.string()
    kinds = {"concurrent_to": pa.list_(text), "payload": pa.binary()}
    schema = pa.schema([(name, kinds.get(name, text)) for name in _COLUMNS])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (
            (file, piece.as_py())
            for batch in batches
            for file, piece in zip(batch.column("file").to_pylist(), batch.column("piece"), strict=True)
        )
        rows, size = [], 0
        for row in joined_records(pieces):
            rows.append(row)
            size += len(row["payload"] or b"")
            if size > 8 << 20 or len(rows) == 5_000:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    pieces = spark.read.option("lineSep", _BEGIN).text(path)
    pieces = pieces.select(F.xxhash64(F.input_file_name()).alias("file"), F.col("value").cast("binary").alias("piece"))
    return pieces.mapInArrow(records, ", ".join(f"{name} {kind}" for name, kind in _COLUMNS.items()))


def captures(records: DataFrame) -> DataFrame:
    """One nested row per response, revisit or resource record, with the records made along with it.

    ``concurrent`` lists requests and metadata as (type, record_id, http_headers, payload), whichever of the
    two records names the other; it is empty without any. ``payload_bytes`` and ``payload_digest`` (lower-case
    hex of SHA-256) describe the full payload, for revisits as their headers state them. Records that repeat
    an id give a capture each.
    """
    is_main = F.col("type").isin("response", "revisit", "resource")
    stated = F.regexp_extract("http_headers", r"(?im)^Content-Length:\s*(\d+)", 1)
    stored = F.col("payload").isNotNull()
    main = records.filter(is_main).select(
        "record_id",
        "type",
        "target_uri",
        "date",
        "refers_to",
        "concurrent_to",
        F.when(stored, F.octet_length("payload")).otherwise(F.nullif(stated, F.lit("")).cast("long")).alias("payload_bytes"),
        F.when(stored, F.sha2("payload", 256)).otherwise(F.regexp_extract("payload_digest", "(?i)^sha256:([0-9a-f]{64})$", 1)).alias("payload_digest"),
        "http_headers",
        "payload",
    )
    # Written out, so that the archives are read twice at most. Payloads of pages stay out of it.
    narrow = records.select(
        "concurrent_to",
        is_main.alias("is_main"),
        F.struct("type", "record_id", "http_headers", F.when(~is_main, F.col("payload")).alias("payload")).alias("record"),
    ).checkpoint()
    beside = narrow.filter("not is_main").select("concurrent_to", "record")
    named_by_main = narrow.filter("is_main").select(
        F.explode("concurrent_to").alias("other"), F.col("record.record_id").alias("main_id")
    )
    together = (
        beside.select(F.explode("concurrent_to").alias("main_id"), "record")
        .unionByName(beside.join(named_by_main, F.col("record.record_id") == F.col("other")).select("main_id", "record"))
        .groupBy("main_id")
        .agg(F.array_sort(F.collect_set("record")).alias("concurrent"))
    )
    return (
        main.join(together, main["record_id"] == together["main_id"], "left")
        .drop("main_id", "concurrent_to")
        .withColumn("concurrent", F.coalesce("concurrent", F.array()))
    )
