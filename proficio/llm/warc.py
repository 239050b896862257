"""Web archives (WARC) with an index that is written first and read first.

Every page becomes one record, compressed by itself, in the archive that its task
writes.  The index keeps the archive, offset, length, URL and digest of each
record.  To read records, select rows of the index: they are sorted by place, and
ranges that lie close together are fetched in one read.

Archives are opened with Arrow's file systems (local or shared folders, HDFS, S3, GCS).
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proficio.functions.joins import join_keys
from proficio.session import ensure_importable, pin, shuffle_partitions

INDEX_SCHEMA = "archive string, offset long, length long, page_id long, url string, payload_digest string, record_type string"
RECORD_SCHEMA = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GAP, _MOST = 1 << 16, 1 << 23  # bytes between ranges that are read together; bytes of one read
# Digests of repeated payloads, about 100 bytes each, that may be broadcast; more are joined by a shuffle.
_BROADCAST_DIGESTS = 200_000


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    parts = urlsplit(folder)
    return (fs.LocalFileSystem(), parts.path) if parts.scheme in ("", "file") else fs.FileSystem.from_uri(folder)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def to_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One uncompressed WARC record; a revisit keeps the HTTP header of its payload but not the payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"\s+", " ", url))
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_SAME_PAYLOAD}"]
    head += [f"WARC-Payload-Digest: sha1:{digest(payload)}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(head).encode("utf-8", "replace") + b"\r\n\r\n" + body + b"\r\n\r\n"


def from_record(record: bytes) -> dict:
    """The fields of ``RECORD_SCHEMA`` in a record; raises ``ValueError`` if the payload is not what its digest says."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    found = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and digest(payload) != found:
        raise ValueError(f"damaged payload of {fields['WARC-Record-ID']}")

    def page(field: str) -> int | None:
        number = fields.get(field, "").removeprefix("<urn:page:").rstrip(">")
        return int(number) if number.lstrip("-").isdigit() else None
    return {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload_digest": found,
            "refers_to": page("WARC-Refers-To"), "payload": None if revisit else payload}


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z",
                   id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write a record per row of ``pages`` into new archives below ``folder`` and return the index.

    Of rows with equal payloads (null: empty) of at least ``min_revisit_bytes``
    bytes, the one with the smallest id is stored and the others revisit it.  Rows that
    repeat that id are stored too, and so are rows without an id.  The index is
    written before this returns; an attempt of a task that failed leaves an
    archive that no index row names.
    """
    ensure_importable(pages.sparkSession)
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                        F.coalesce(html_col, F.lit("")).alias("html"))
    digests = rows.select("page_id", F.sha1(F.col("html").cast("binary")).alias("same"), F.octet_length("html").alias("size"))
    repeated = pin(digests.where(F.col("size") >= min_revisit_bytes).groupBy("same").agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("same", "first"))
    rows = join_keys(rows.withColumn("same", F.sha1(F.col("html").cast("binary"))), repeated, ["same"], "left",
                     n_keys=repeated.count(), limit=_BROADCAST_DIGESTS)
    rows = rows.select("page_id", "url", "html", F.expr("IF(first <> page_id, first, NULL)").alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open(folder)
        files.create_dir(root, recursive=True)
        name = f"pages-{uuid.uuid4().hex}.warc.gz"
        offset = 0
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                index = []
                for page_id, url, html, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                    payload = html.encode("utf-8", "replace")
                    packer = zlib.compressobj(wbits=31)
                    packed = packer.compress(to_record(page_id, url, payload, refers_to, date)) + packer.flush()
                    out.write(packed)
                    index.append((name, offset, len(packed), page_id, url, digest(payload), "response" if refers_to is None else "revisit"))
                    offset += len(packed)
                yield _batch(index, _INDEX)
    rows.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


_INDEX = pa.schema([("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("page_id", pa.int64()), ("url", pa.string()),
                    ("payload_digest", pa.string()), ("record_type", pa.string())])
_RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
                     ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def joint_ranges(places: Iterator[tuple[str, int, int]]) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Group sorted ``(archive, offset, length)`` into runs that one read can fetch."""
    archive, run = None, []
    for name, offset, length in places:
        if run and (name != archive or offset > sum(run[-1]) + _GAP or offset + length > run[0][0] + _MOST):
            yield archive, run
            run = []
        archive = name
        run.append((offset, length))
    if run:
        yield archive, run


def read_records(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records that rows of the ``index`` of ``folder`` name, as ``RECORD_SCHEMA``.

    Payloads of revisits are null, and all are without ``with_payload``; their size and digest are always given.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open(folder)
        places = (place for batch in batches for place in zip(*(column.to_pylist() for column in batch.columns)))
        for archive, run in joint_ranges(places):
            with files.open_input_file(f"{root}/{archive}") as source:
                data = source.read_at(sum(run[-1]) - run[0][0], run[0][0])
            rows = []
            for offset, length in run:
                row = from_record(zlib.decompress(data[offset - run[0][0]:][:length], wbits=31))
                rows.append(tuple((row | ({} if with_payload else {"payload": None})).values()))
            yield _batch(rows, _RECORD)

    ensure_importable(index.sparkSession)
    places = index.select("archive", "offset", "length").repartitionByRange(
        shuffle_partitions(index.sparkSession), "archive", "offset").sortWithinPartitions("archive", "offset")
    return places.mapInArrow(read, RECORD_SCHEMA)
