"""Writes pages as WARC archives with an index, and reads selected records back by byte range.

The index comes first: file, offset, length, address and digest of every record.
Readers sort the wanted entries, join neighbouring byte ranges into one read
and parse the records from it.
"""

from __future__ import annotations

import base64
import hashlib
import math
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import new_work_dir

INDEX_SCHEMA = ("file string, offset long, length long, page_id long, url string, "
                "payload_digest string, record_type string")
RECORD_SCHEMA = ("page_id long, url string, record_type string, refers_to long, "
                 "payload_bytes long, payload_digest string, payload binary")
PAGE_URN = "urn:page:"


def with_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """``pages`` with payload, digest and ``keeper``: the largest page id among equal payloads.

    ``keeper`` is null for payloads that are unique or shorter than ``min_bytes``.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digested = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    path = new_work_dir(pages.sparkSession, "repeated-payloads")
    (digested.where(F.octet_length("payload") >= min_bytes)
     .groupBy("digest").agg(F.max("page_id").alias("keeper"), F.count("*").alias("copies"))
     .where("copies > 1").select("digest", "keeper").write.parquet(path))
    return digested.join(pages.sparkSession.read.parquet(path), "digest", "left")


def record(page_id, url, payload: bytes, sha1: str, refers_to, date: str) -> bytes:
    """One gzip member with a response record, or a revisit that holds the HTTP head only."""
    digest = "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode()
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <{PAGE_URN}{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
             "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: {digest}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\r\n]", "", url))
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <{PAGE_URN}{refers_to}>"]
    block = http + payload if refers_to is None else http
    head = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode() + b"\r\n\r\n"
    member = zlib.compressobj(1, zlib.DEFLATED, 31)
    return member.compress(head + block + b"\r\n\r\n") + member.flush()


def parse(member: bytes) -> tuple:
    """The fields of ``RECORD_SCHEMA`` from one gzip member."""
    raw = zlib.decompress(member, 31)
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    number = lambda urn: int(urn[len(PAGE_URN) + 1:-1]) if urn and urn != f"<{PAGE_URN}>" else None
    sha1 = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    if fields["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != sha1:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return (number(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"],
            number(fields.get("WARC-Refers-To")), size, sha1,
            payload if fields["WARC-Type"] == "response" else None)


def to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 1000,
                   date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Writes every page to an archive in ``folder`` and returns the stored index.

    ``pages`` has page_id, url and html; other columns are ignored.  A null html
    is an empty payload.  Among equal payloads of ``min_revisit_bytes`` or more,
    rows with the largest page id are responses and the others revisit it;
    repeated rows of that id are all responses.  A task that runs again writes a new file; only
    files of finished tasks are in the index.
    """
    index_type = pa.schema([(n, pa.string() if t == "string" else pa.int64())
                            for n, t in (c.split() for c in INDEX_SCHEMA.split(", "))])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:8]}.warc.gz"
        out, offset = None, 0
        for batch in batches:
            rows = []
            for x in batch.to_pylist():
                out = out or store.open_output_stream(f"{root}/{name}", compression=None)
                keeper = x["keeper"] if x["keeper"] != x["page_id"] else None
                data = record(x["page_id"], x["url"], x["payload"], x["digest"], keeper, date)
                out.write(data)
                rows.append((name, offset, len(data), x["page_id"], x["url"], x["digest"],
                             "response" if keeper is None else "revisit"))
                offset += len(data)
            if rows:
                yield to_batch(rows, index_type)
        if out:
            out.close()

    index = f"{folder}/index"
    with_revisits(pages, min_revisit_bytes).mapInArrow(write, INDEX_SCHEMA).write.parquet(index)
    return pages.sparkSession.read.parquet(index)


def read_records(index: DataFrame, folder: str, max_gap: int = 64 << 10,
                 max_read: int = 4 << 20, task_bytes: int = 8 << 20) -> DataFrame:
    """The records that ``index`` selects, with their payloads (null for revisits).

    Entries are sorted by place, and ranges at most ``max_gap`` bytes apart are
    read at once, up to ``max_read`` bytes.  A task reads about ``task_bytes``.  An empty index gives no records.
    """
    record_type = pa.schema([(n, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[t])
                             for n, t in (c.split() for c in RECORD_SCHEMA.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        store, root = fs.FileSystem.from_uri(folder)
        name, source, span = None, None, []

        def fetch() -> pa.RecordBatch:
            first = span[0][0]
            source.seek(first)
            data = source.read(span[-1][0] + span[-1][1] - first)
            return to_batch([parse(data[at - first:at - first + size]) for at, size in span], record_type)

        for batch in batches:
            for x in batch.to_pylist():
                end = span[-1][0] + span[-1][1] if span else 0
                if span and (x["file"] != name or x["offset"] - end > max_gap
                             or x["offset"] + x["length"] - span[0][0] > max_read):
                    yield fetch()
                    span = []
                if x["file"] != name:
                    if source:
                        source.close()
                    name = x["file"]
                    source = store.open_input_file(f"{root}/{name}")
                span.append((x["offset"], x["length"]))
        if span:
            yield fetch()
            source.close()

    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(1, math.ceil(size / task_bytes))
    return (index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset")
            .sortWithinPartitions("file", "offset").mapInArrow(read, RECORD_SCHEMA))
