"""Web pages as WARC archives, written and read in chunks.

A payload travels as rows of record id and chunk number, so neither side holds more than
one chunk of it.  Each writing task makes one archive under a name of its own; only files
named by finished tasks are listed, so a task that is lost or repeated leaves no trace in
the listing.  Equal payloads are stored once: other records revisit the stored one.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.tables import read_table, store
from keyflow.session import job_dir

# Bytes of payload in one row.
CHUNK_BYTES = 1 << 20

# A file has no date of its own for a page, so records carry the date of the archive format.
RECORD_DATE = "1970-01-01T00:00:00Z"

RECORDS = ("record_id string, page_id long, url string, record_type string, refers_to long, "
           "chunk int, last boolean, payload binary, payload_bytes long, payload_digest string")


def _open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and plain path of a local path or a URI (file, hdfs, s3, gs)."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def _record_rows(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """For each page a head row (chunk -1) and the rows of its payload.

    A record's id comes from its page_id, url and payload, so any task that is run again
    gives the same one.
    """
    payload = F.coalesce(F.encode(F.col("html").cast("string"), "UTF-8"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    rows = rows.select("*", F.sha1("payload").alias("digest"), F.octet_length("payload").cast("long").alias("size"))
    name = F.coalesce(F.col("page_id").cast("string"), F.lit("-"))
    rows = rows.withColumn("record_id", F.md5(F.concat_ws(" ", name, "digest", F.coalesce("url", F.lit("")))))
    heads = store(rows.drop("payload"), "warc")
    stored = (heads.filter(F.col("size") >= min_revisit_bytes).groupBy("digest")
              .agg(F.max(F.struct("page_id", "record_id")).alias("stored")))
    stored = store(stored, "warc")  # apart from the join, so that Spark can split the pages of a common payload
    heads = heads.join(stored, "digest", "left").select(
        "record_id", F.lit(-1).alias("chunk"), F.lit(None).cast("binary").alias("payload"),
        F.struct("page_id", "url", "digest", "size", "stored").alias("head"))
    numbers = F.sequence(F.lit(0), F.floor((F.col("size") - 1) / CHUNK_BYTES).cast("int"))
    chunks = rows.filter("size > 0").select("record_id", F.explode(numbers).alias("chunk"), "payload").select(
        "record_id", "chunk", F.substring("payload", F.col("chunk") * CHUNK_BYTES + 1, F.lit(CHUNK_BYTES)).alias("payload"))
    return heads.unionByName(chunks, allowMissingColumns=True)


def _head(record_id: str, head: dict, revisit: dict | None) -> bytes:
    """The lines before a record's payload; ``revisit`` is the stored record, if another."""
    digest = base64.b32encode(bytes.fromhex(head["digest"])).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {head['size']}\r\n\r\n".encode()
    lines = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.UUID(record_id)}>",
        "WARC-Date": RECORD_DATE,
        "WARC-Target-URI": None if head["url"] is None else quote(head["url"], safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + (0 if revisit else head["size"]),
        "Page-ID": head["page_id"],
    }
    if revisit:
        lines |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  "WARC-Refers-To": f"<urn:uuid:{uuid.UUID(revisit['record_id'])}>", "Refers-To-Page-ID": revisit["page_id"]}
    text = "".join(f"{k}: {v}\r\n" for k, v in lines.items() if v is not None)
    return f"WARC/1.1\r\n{text}\r\n".encode() + http


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as gzipped WARC files; returns their paths (file).

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the largest
    page_id is stored and the others revisit it.  A null html is an empty payload.  Rows
    repeated exactly become one stored record and revisits of it.  ``folder`` is new and on
    storage that all executors share.
    """
    rows = _record_rows(pages, min_revisit_bytes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open_folder(folder)

        def parts_of(batch: pa.RecordBatch) -> Iterator[dict]:
            """The rows of a batch, with one payload at a time as a copy."""
            small, payloads = batch.select(["record_id", "chunk", "head"]).to_pylist(), batch.column("payload")
            return (row | {"payload": payloads[i].as_py()} for i, row in enumerate(small))

        rows = (r for b in batches for r in parts_of(b))
        first = next(rows, None)
        if first is None:
            return
        system.create_dir(path, recursive=True)
        file = f"{path}/pages-{uuid.uuid4().hex}.warc.gz"
        with system.open_output_stream(file, compression=None) as out:
            def every():
                yield first
                yield from rows

            for record_id, parts in groupby(every(), key=lambda r: r["record_id"]):
                copies, done, member = [], -1, None
                for part in parts:
                    if part["chunk"] < 0:
                        copies.append(part["head"])
                        if len(copies) == 1:
                            stored = part["head"]["stored"]
                            revisit = stored if stored and stored["record_id"] != record_id else None
                            member = zlib.compressobj(wbits=31)
                            out.write(member.compress(_head(record_id, part["head"], revisit)))
                    elif part["chunk"] > done and not revisit:
                        done = part["chunk"]
                        out.write(member.compress(part["payload"]))
                out.write(member.compress(b"\r\n\r\n") + member.flush())
                for number, head in enumerate(copies[1:]):
                    again = hashlib.md5(f"{record_id} {number}".encode()).hexdigest()
                    target = revisit or {"record_id": record_id, "page_id": head["page_id"]}
                    member = zlib.compressobj(wbits=31)
                    out.write(member.compress(_head(again, head, target if head["stored"] else None) + b"\r\n\r\n") + member.flush())
        yield pa.record_batch([pa.array([file])], ["file"])

    return store(rows.repartition("record_id").sortWithinPartitions("record_id", "chunk").mapInArrow(run, "file string"), "warc")


class _Members:
    """The bytes of a gzip file of many members, read in pieces of bounded size."""

    def __init__(self, source):
        self.source, self.member, self.data, self.rest = source, zlib.decompressobj(wbits=31), b"", b""

    def _more(self) -> bool:
        while True:
            if self.member.eof:
                self.rest, self.member = self.member.unused_data, zlib.decompressobj(wbits=31)
            packed = self.rest or self.member.unconsumed_tail or self.source.read(1 << 16)
            self.rest = b""
            if not packed:
                return False
            if piece := self.member.decompress(packed, CHUNK_BYTES):
                self.data += piece
                return True

    def line(self) -> bytes | None:
        while b"\r\n" not in self.data:
            if not self._more():
                return None
        line, _, self.data = self.data.partition(b"\r\n")
        return line

    def fields(self) -> dict[str, str]:
        return dict(line.decode().split(": ", 1) for line in iter(self.line, b""))

    def read(self, most: int) -> bytes:
        while len(self.data) < most and self._more():
            pass
        piece, self.data = self.data[:most], self.data[most:]
        return piece


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the WARC files named by ``file``, as chunk rows.

    Each record has one row per chunk, numbered from 0, with the count and digest (base32
    SHA-1) of the payload on the ``last`` one.  They are computed along the way; a response
    that ends early or differs from its digest fails the job.  A revisit has one row, with
    the values of the payload it refers to.  ``payloads=False`` leaves the bytes out.
    """
    def records(file: str) -> Iterator[tuple]:
        system, path = _open_folder(file)
        with system.open_input_stream(path, compression=None) as source:
            stream = _Members(source)
            while (version := stream.line()) is not None:
                if not version:
                    continue  # the empty lines after a record
                head = stream.fields()
                stream.line()  # the HTTP status
                size = int(stream.fields()["Content-Length"])
                expected = head["WARC-Payload-Digest"].removeprefix("sha1:")
                page, refers = (int(head[k]) if k in head else None for k in ("Page-ID", "Refers-To-Page-ID"))
                same = (head["WARC-Record-ID"][10:-1], page, head.get("WARC-Target-URI"), head["WARC-Type"], refers)
                if head["WARC-Type"] == "revisit":
                    yield *same, 0, True, None, size, expected
                    continue
                digest, left, chunk = hashlib.sha1(), size, 0
                while True:
                    data = stream.read(min(left, CHUNK_BYTES))
                    digest.update(data)
                    left -= len(data)
                    if not left:
                        break
                    if not data:
                        raise ValueError(f"{file}: record {same[0]} ends {left} bytes early")
                    yield *same, chunk, False, data if payloads else None, None, None
                    chunk += 1
                found = base64.b32encode(digest.digest()).decode()
                if found != expected:
                    raise ValueError(f"{file}: record {same[0]} has digest {found}, not {expected}")
                yield *same, chunk, True, data if payloads else None, size, found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int32(), pa.bool_(), pa.binary(), pa.int64(), pa.string()]
        names = [c.split()[0] for c in RECORDS.split(", ")]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            for file in batch.column(0).to_pylist():
                rows, held = [], 0
                for row in records(file):
                    rows.append(row)
                    held += 200 + len(row[7] or b"")
                    if held > 4 * CHUNK_BYTES:
                        yield batch_of(rows)
                        rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    # A number of its own keeps Spark from merging these few short rows into one task.
    return files.select("file").repartition(max(1, files.count())).mapInArrow(run, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write ``pages`` as WARC archives, read them back, and return one row per record."""
    files = write_archives(read_table(spark, data_dir, "pages"), folder or job_dir(spark, "archives"))
    return read_archives(files, payloads=False).filter("last").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "record_id")
