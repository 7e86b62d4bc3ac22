"""Web archives (WARC 1.1) written and read by Spark tasks, through an index of their records.

The index has the file, offset, length, URL and payload digest of every record.
Reading starts from it: selected records are sorted by place, and neighbours are
fetched together with one byte-range read.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.storage import saved
from deskpulse.operators.joins import broadcast_if_small

MIN_REVISIT_BYTES = 1000
MAX_GAP = 64 << 10
MAX_READ = 8 << 20
MAX_REPEATED_BROADCAST = 250_000
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "file string, offset bigint, length bigint, url string, payload_digest string, page_id bigint"
_RECORD = "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, payload_bytes bigint, payload binary"


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI (local, HDFS, S3, GCS) and the path within it."""
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _record(row: dict, captured: str) -> bytes:
    revisit = row["refers_to"] is not None
    url = "".join(c if c > " " else f"%{ord(c):02X}" for c in row["url"] or "")
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{row["page_id"]} {url} {row["payload_digest"]}')}>",
        "WARC-Date": captured,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{row['payload_digest']}",
        "WARC-Profile": _PROFILE if revisit else "",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": "" if row["page_id"] is None else str(row["page_id"]),
        "Refers-To-Page-ID": str(row["refers_to"]) if revisit else "",
        "Payload-Length": str(row["payload_bytes"]),
    }
    block = _HTTP + (b"" if revisit else row["payload"])
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v)
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def _write(folder: str, captured: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        # A retried task writes a file of its own; the index names only those of tasks that ended well.
        name, offset = f"{uuid.uuid4().hex}.warc", 0
        with store.open_output_stream(f"{root}/{name}") as out:
            for batch in batches:
                index = []
                for row in batch.to_pylist():
                    record = _record(row, captured)
                    out.write(record)
                    index.append((f"{folder}/{name}", offset, len(record), row["url"], row["payload_digest"], row["page_id"]))
                    offset += len(record)
                columns = zip(*index, strict=True) if index else [[]] * 6
                types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                names = ["file", "offset", "length", "url", "payload_digest", "page_id"]
                yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names)

    return write


def write_archives(pages: DataFrame, folder: str, captured: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each row of ``pages`` (``page_id, url, html``) under ``folder``; return the index.

    The payload is the HTML in UTF-8, empty for a null. Of records with the same
    payload of 1000 bytes or more, the one with the largest ``page_id`` is a response
    and the others are revisits that refer to it; all others are responses. Rows that
    share that largest id are all responses, as are rows without an id where no row
    has one. Other columns are ignored; an empty table gives an empty index.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", payload.alias("payload"))
    rows = rows.select("*", F.sha1("payload").alias("payload_digest"), F.length("payload").cast("bigint").alias("payload_bytes"))
    large = rows.filter(F.col("payload_bytes") >= MIN_REVISIT_BYTES)
    repeated = large.groupBy("payload_digest").agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    repeated = saved(repeated.filter("n > 1 AND first IS NOT NULL").drop("n"), "repeated-payloads")
    joined = rows.join(broadcast_if_small(repeated, MAX_REPEATED_BROADCAST), "payload_digest", "left")
    refers = F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))
    records = joined.select("page_id", "url", F.when(refers.isNull(), F.col("payload")).alias("payload"), "payload_digest", "payload_bytes", refers.alias("refers_to"))
    return saved(records.mapInArrow(_write(folder, captured), _INDEX), "archive-index")


def _parse(record: bytes) -> tuple:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda name: int(fields[name]) if name in fields else None
    if fields["WARC-Type"] == "revisit":
        payload, digest, size = None, fields["WARC-Payload-Digest"].removeprefix("sha1:"), number("Payload-Length")
    else:
        payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
        digest, size = hashlib.sha1(payload).hexdigest(), len(payload)
    return number("Page-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], number("Refers-To-Page-ID"), digest, size, payload


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    names = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]

    def fetch(run: list[tuple[str, int, int]]) -> pa.RecordBatch:
        store, path = open_store(run[0][0])
        first, end = run[0][1], max(offset + length for _, offset, length in run)
        with store.open_input_file(path) as source:
            data = source.read_at(end - first, first)
        records = [_parse(data[offset - first : offset - first + length]) for _, offset, length in run]
        return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(*[zip(*records, strict=True), types], strict=True)], names)

    run: list[tuple[str, int, int]] = []
    for batch in batches:
        for place in zip(*[batch.column(c).to_pylist() for c in ("file", "offset", "length")], strict=True):
            far = run and (place[0] != run[0][0] or place[1] - sum(run[-1][1:]) > MAX_GAP or place[1] + place[2] - run[0][1] > MAX_READ)
            if far:
                yield fetch(run)
                run = []
            run.append(place)
    if run:
        yield fetch(run)


def read_records(index: DataFrame) -> DataFrame:
    """The records that rows of an index point to: ids, URL, type, what they refer to, and the payload.

    Digest and size of a response are computed from the payload as read; a revisit
    has no payload of its own and carries those of the one it refers to. Select rows
    of the index first (by URL, host or digest) to read only those records.
    """
    places = index.select("file", "offset", "length", F.floor(F.col("offset") / (4 * MAX_READ)).alias("stretch"))
    return places.repartition("file", "stretch").sortWithinPartitions("file", "offset").drop("stretch").mapInArrow(_read, _RECORD)
