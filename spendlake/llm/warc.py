"""WARC archives as chunked record tables.

A payload is handled as rows of (record, chunk number, at most ``CHUNK_BYTES``
bytes) from the table to the archive file and back, with a digest that is
carried from chunk to chunk, so no step in Python holds a whole record.

Writing: records with equal payloads of at least ``REVISIT_FROM`` bytes are
stored once, as the response with the largest id; the others are revisits that
refer to it. Each task appends to archive files of its own in the given folder
and reports the finished ones; files of failed or repeated attempts are never
reported, so they are never read. Folders may be on any store that Arrow can
open (shared file systems, hdfs, s3, gs).

Reading: each archive file is streamed by one task into chunk rows.

Null payloads are empty. Null URLs leave the record's own identifier as its
target. Record ids are long, unique and not null; rows without an id are
refused by the write. An empty table gives no archives and no records.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

from spendlake.session import materialize

CHUNK_BYTES = 1 << 14
REVISIT_FROM = 1000
FILE_BYTES = 1 << 28
_END = b"\r\n\r\n"


def with_revisits(
    pages: DataFrame, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html"
) -> DataFrame:
    """One row per record to write: record_id, url, payload (binary), digest
    (SHA-1, hexadecimal), size, and refers_to (null for responses)."""
    payload = F.coalesce(F.encode(pages[payload_column], "UTF-8"), F.lit(b""))
    records = pages.select(
        pages[id_column].cast("long").alias("record_id"), pages[url_column].alias("url"), payload.alias("payload")
    ).select("*", F.sha1("payload").alias("digest"), F.octet_length("payload").cast("long").alias("size"))
    first = (
        records.where(F.col("size") >= REVISIT_FROM).groupBy("digest", "size")
        .agg(F.max("record_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    )
    repeats = (
        records.where(F.col("size") >= REVISIT_FROM).select("record_id", "digest", "size")
        .join(first, ["digest", "size"]).where("record_id < first")
        .select("record_id", F.col("first").alias("refers_to"))
    )
    # Written first, so that Spark knows their size: few repeats are sent to the records,
    # and the payloads stay where they are.
    return records.join(materialize(repeats, "warc-repeats"), "record_id", "left")


def in_chunks(records: DataFrame) -> DataFrame:
    """Chunk rows of the records, each record's chunks in order. Revisits have
    one empty chunk."""
    stored = F.when(F.col("refers_to").isNull(), F.col("size")).otherwise(0)
    last = F.greatest(F.ceil(stored / CHUNK_BYTES) - 1, F.lit(0)).cast("int")
    return (
        records.withColumn("last_chunk", last).withColumn("chunk", F.explode(F.sequence(F.lit(0), "last_chunk")))
        .select(
            "record_id", "url", "digest", "size", "refers_to", "chunk", "last_chunk",
            F.when(F.col("refers_to").isNull(), F.substring("payload", F.col("chunk") * CHUNK_BYTES + 1, F.lit(CHUNK_BYTES)))
            .otherwise(F.lit(b"")).alias("data"),
        )
    )


def write_archives(chunks: DataFrame, folder: str, written_at: str | None = None) -> DataFrame:
    """Append the chunk rows to archive files in ``folder``; the result lists
    the finished files (path, records) and must be stored before it is used, as
    every evaluation writes new files. ``written_at`` is the time to state in
    the records (ISO 8601, UTC; default: now)."""
    date = written_at or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, name, records, digest = None, "", 0, None
        for batch in batches:
            for row in _rows(batch):
                if row["chunk"] == 0:
                    if out is None:
                        name, records = f"{uuid.uuid4().hex}.warc", 0
                        out = store.open_output_stream(f"{root}/{name}")
                    out.write(_header(row, date))
                    digest = hashlib.sha1()
                out.write(row["data"])
                digest.update(row["data"])
                if row["chunk"] < row["last_chunk"]:
                    continue
                if row["refers_to"] is None and digest.hexdigest() != row["digest"]:
                    raise ValueError(f"record {row['record_id']} was not written whole")
                out.write(_END)
                records += 1
                if out.tell() >= FILE_BYTES:
                    out.close()
                    out = None
                    yield _listed(name, records)
        if out is not None:
            out.close()
            yield _listed(name, records)

    return chunks.mapInArrow(write, "path string, records long").select(
        F.concat(F.lit(folder.rstrip("/") + "/"), "path").alias("path"), "records"
    )


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """The rows of a batch, one at a time."""
    for i in range(batch.num_rows):
        yield {name: batch.column(name)[i].as_py() for name in batch.schema.names}


def _listed(name: str, records: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{"path": name, "records": records}])


def _header(row: dict, date: str) -> bytes:
    """WARC and HTTP header of a record, up to its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['size']}\r\n\r\n".encode()
    revisit = row["refers_to"] is not None
    record = f"urn:page:{row['record_id']}"
    url = "".join(f"%{b:02X}" if b <= 32 or b == 127 else chr(b) for b in (row["url"] or record).encode())
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{record}>",
        f"WARC-Target-URI: {url}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(row['digest'])).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + (0 if revisit else row['size'])}",
    ]
    if revisit:
        fields[5:5] = [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:page:{row['refers_to']}>",
        ]
    return "\r\n".join(fields).encode("latin-1") + _END + http


def read_archives(files: DataFrame) -> DataFrame:
    """Chunk rows of the listed archive files: record_id, record_type,
    refers_to, url, chunk, data, last (whether it is the record's last chunk),
    and, carried up to and including this chunk, ``bytes`` and the SHA-1
    ``digest``; revisits carry the size and digest of the payload they repeat."""
    schema = (
        "record_id long, record_type string, refers_to long, url string, chunk int, data binary, last boolean, "
        "bytes long, digest string"
    )
    names = [field.split()[0] for field in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                with io.BufferedReader(store.open_input_stream(name), CHUNK_BYTES) as source:
                    for group in _grouped(_records(source)):
                        yield pa.RecordBatch.from_pylist(group, arrow)

    arrow = pa.schema([
        (name, kind) for name, kind in zip(names, (
            pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int32(), pa.binary(), pa.bool_(), pa.int64(), pa.string()
        ))
    ])
    return files.select("path").repartition(max(1, files.count())).mapInArrow(read, schema)


def _grouped(rows: Iterator[dict]) -> Iterator[list[dict]]:
    """Lists of rows with about one chunk of data each."""
    group, held = [], 0
    for row in rows:
        group.append(row)
        held += len(row["data"]) + 500
        if held >= CHUNK_BYTES:
            yield group
            group, held = [], 0
    if group:
        yield group


def _records(source: io.BufferedReader) -> Iterator[dict]:
    """The chunk rows of all records of an archive file."""
    while source.readline():
        record, _ = _fields(source)
        http, header_bytes = _fields(source)
        left = int(record["content-length"]) - header_bytes
        row = {
            "record_id": _page(record["warc-record-id"]),
            "record_type": record["warc-type"],
            "refers_to": _page(record["warc-refers-to"]) if "warc-refers-to" in record else None,
            "url": record["warc-target-uri"],
        }
        chunk, seen, digest = 0, 0, hashlib.sha1()
        while chunk == 0 or left:
            data = source.read(min(left, CHUNK_BYTES))
            if len(data) < min(left, CHUNK_BYTES):
                raise ValueError(f"record {row['record_id']} ends early")
            digest.update(data)
            seen, left = seen + len(data), left - len(data)
            yield row | {"chunk": chunk, "data": data, "last": not left, "bytes": seen, "digest": digest.hexdigest()} | (
                {} if row["refers_to"] is None else {
                    "bytes": int(http["content-length"]),
                    "digest": base64.b32decode(record["warc-payload-digest"].removeprefix("sha1:")).hex(),
                }
            )
            chunk += 1
        source.read(len(_END))


def _page(identifier: str) -> int:
    return int(identifier.strip("<>").removeprefix("urn:page:"))


def _fields(source: io.BufferedReader) -> tuple[dict[str, str], int]:
    """Header fields up to the next empty line, and their length in bytes."""
    fields, size = {}, 0
    while True:
        line = source.readline()
        size += len(line)
        if not line.rstrip(b"\r\n"):
            return fields, size
        try:
            text = line.decode("utf-8")
        except UnicodeDecodeError:  # archives of other writers
            text = line.decode("latin-1")
        name, _, value = text.partition(":")
        fields[name.lower()] = value.strip()
