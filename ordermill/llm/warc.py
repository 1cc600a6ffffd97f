"""Web archives: pages written as WARC records, read back and assembled into one row per capture.

A capture is several records: the request, the response (or a revisit of an
equal earlier response) and metadata.  The archive ties them together only by
``WARC-Concurrent-To`` identifiers, so readers that want captures have to join
the records again.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.common import durable, shared_dir

# Shorter payloads are stored again rather than revisited.
MIN_REVISIT_BYTES = 1_000
ARCHIVE_BYTES = 1 << 30
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_COMPRESSION = 1


def _open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def record_id(kind: str, page_id: int | None, url: str | None, digest: str) -> str:
    """Identifier of a page's record; the same page gives the same identifier."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {page_id} {digest} {url}')}>"


def record(headers: dict[str, str | None], block: bytes) -> bytes:
    """One WARC record as a gzip member of its own, as archive readers expect."""
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    packer = zlib.compressobj(_COMPRESSION, wbits=31)
    data = f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    return packer.compress(data) + packer.flush()


def capture_records(
    page_id: int | None, url: str | None, payload: bytes, digest: str, revisits: str | None, date: str
) -> Iterator[bytes]:
    """Request, response or revisit, and metadata records of a page; ``revisits`` is the record it repeats."""
    target = None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~")
    own = record_id("response", page_id, url, digest)
    common = {"WARC-Date": date, "WARC-Target-URI": target}
    parts = urlsplit(target or "") if not target or "[" not in target else urlsplit("")
    request = f"GET {parts.path or '/'}{'?' * bool(parts.query)}{parts.query} HTTP/1.1\r\nHost: {parts.netloc}\r\n\r\n"
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    yield record({"WARC-Type": "request", "WARC-Record-ID": record_id("request", page_id, url, digest), **common,
                  "WARC-Concurrent-To": own, "Content-Type": "application/http; msgtype=request"}, request.encode())
    yield record({"WARC-Type": "revisit" if revisits else "response", "WARC-Record-ID": own, **common,
                  "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Refers-To": revisits,
                  "WARC-Profile": REVISIT_PROFILE if revisits else None,
                  "Content-Type": "application/http; msgtype=response"}, answer if revisits else answer + payload)
    fields = "" if page_id is None else f"page-id: {page_id}\r\n"
    yield record({"WARC-Type": "metadata", "WARC-Record-ID": record_id("metadata", page_id, url, digest), **common,
                  "WARC-Concurrent-To": own, "Content-Type": "application/warc-fields"}, fields.encode())


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Write every page to archives in ``folder`` and return their paths (``path``, ``captures``).

    Of pages with equal payloads of at least ``MIN_REVISIT_BYTES``, the one with
    the largest id is stored and the others revisit it.  A task that runs again
    writes new files, and only the files of finished tasks are in the result.
    """
    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
        F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html"),
    ).withColumn("digest", F.sha1("html"))
    # Stored first: Spark splits a payload with very many copies in a join only then.
    stored = durable(
        rows.where(F.octet_length("html") >= MIN_REVISIT_BYTES).groupBy("digest")
        .agg(F.max(F.struct("page_id", "url")).alias("stored"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = _open_folder(folder)
        store.create_dir(top, recursive=True)
        name, out, written, captures = "", None, 0, 0

        def close() -> Iterator[pa.RecordBatch]:
            if out is not None:
                out.close()
                yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "captures": [captures]})

        for batch in batches:
            for page_id, url, html, digest, stored in zip(*batch.columns):
                page_id, url, digest, stored = page_id.as_py(), url.as_py(), digest.as_py(), stored.as_py()
                revisits = None
                if stored and stored["page_id"] != page_id:
                    revisits = record_id("response", stored["page_id"], stored["url"], digest)
                if out is None:
                    name, written, captures = f"{uuid.uuid4()}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{top}/{name}", compression=None)
                payload = html.as_buffer().to_pybytes()
                for data in capture_records(page_id, url, payload, digest, revisits, date):
                    out.write(data)
                    written += len(data)
                captures += 1
                if written >= ARCHIVE_BYTES:
                    yield from close()
                    out = None
        yield from close()

    marked = rows.join(stored, "digest", "left").select("page_id", "url", "html", "digest", "stored")
    return durable(marked.mapInArrow(run, "path string, captures long"))


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n"))
    return {k.strip().lower(): v.strip() for k, colon, v in pairs if colon}


def read_archive(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an uncompressed archive stream, one at a time."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue  # the empty lines after a record
        head = bytearray()
        while (line := stream.readline()).strip():
            head += line
        headers = _fields(bytes(head))
        size = int(headers["content-length"])
        block = stream.read(size)
        if len(block) != size:
            raise ValueError(f"record {headers.get('warc-record-id')} is cut off")
        yield headers, block


RECORDS = ("type string, record_id string, concurrent_to string, refers_to string, url string, digest string, "
           "payload_bytes long, fields map<string,string>")


def read_records(archives: DataFrame) -> DataFrame:
    """One row per record of the archives named in ``path``; payloads are measured and digested, not returned.

    A response's digest and size are those of the payload read.  A revisit has
    no payload and takes both from its headers.
    """
    names = [c.split(" ")[0] for c in RECORDS.split(", ")]
    kinds = [pa.string()] * 6 + [pa.int64(), pa.map_(pa.string(), pa.string())]

    def row(headers: dict[str, str], block: bytes) -> tuple:
        kind = headers.get("warc-type")
        digest, size, fields = None, None, {}
        if kind in ("response", "revisit"):
            head, _, payload = block.partition(b"\r\n\r\n")
            digest, size = hashlib.sha1(payload).hexdigest(), len(payload)
            if kind == "revisit":
                digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
                size = int(_fields(head).get("content-length", 0))
        elif kind == "metadata":
            fields = _fields(block)
        return (kind, headers.get("warc-record-id"), headers.get("warc-concurrent-to"), headers.get("warc-refers-to"),
                headers.get("warc-target-uri"), digest, size, list(fields.items()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

        rows: list[tuple] = []
        for paths in batches:
            for path in paths.column(0).to_pylist():
                store, name = _open_folder(path)
                with store.open_input_stream(name, compression=None) as raw, gzip.open(raw) as stream:
                    for headers, block in read_archive(stream):
                        rows.append(row(headers, block))
                        if len(rows) == 5_000:
                            yield batch(rows)
                            rows = []
        if rows:
            yield batch(rows)

    return archives.select("path").mapInArrow(run, RECORDS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``capture_id``, ``request``, ``response`` and ``metadata``.

    Requests and metadata name their response in ``concurrent_to``, and all
    records meet on the response's id.  A missing record is NULL, and of
    repeated ones the first by record id counts.
    """
    parts = {"request": ("request",), "response": ("response", "revisit"), "metadata": ("metadata",)}
    body = F.struct("record_id", "type", "url", "digest", "payload_bytes", "refers_to", "fields")
    anchor = F.when(F.col("type").isin("request", "metadata"), F.col("concurrent_to")).otherwise(F.col("record_id"))
    return (
        records.where(F.col("type").isin([t for kinds in parts.values() for t in kinds]))
        .groupBy(anchor.alias("capture_id"))
        .agg(*(F.min_by(F.when(F.col("type").isin(*kinds), body), F.when(F.col("type").isin(*kinds), F.col("record_id")))
               .alias(name) for name, kinds in parts.items()))
    )


def archive_round_trip(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in the shared folder, read the archives and report each capture.

    Columns: ``page_id``, ``payload_bytes``, ``payload_digest`` (hexadecimal
    SHA-1), ``record_type`` and ``refers_to``, the page that a revisit repeats.
    NULL and empty pages have an empty payload.  NULL ids are kept.  Rows equal in
    id, url and html are one capture.  Other columns are ignored.
    """
    archives = write_archives(pages, f"{shared_dir(spark)}/archives-{uuid.uuid4()}")
    captures = durable(assemble_captures(read_records(archives)).select(
        "capture_id", F.col("metadata.fields")["page-id"].cast("long").alias("page_id"), "response"
    ))
    result = captures.select(
        "page_id", F.col("response.payload_bytes").alias("payload_bytes"), F.col("response.digest").alias("payload_digest"),
        F.col("response.type").alias("record_type"), F.col("response.refers_to").alias("stored"),
    )
    revisited = captures.where("response.type = 'response'").select(
        F.col("capture_id").alias("stored"), F.col("page_id").alias("refers_to")
    )
    return result.where("stored is null").withColumn("refers_to", F.lit(None).cast("long")).drop("stored").unionByName(
        result.where("stored is not null").join(revisited, "stored", "left").drop("stored")
    )
