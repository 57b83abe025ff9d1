"""Writing and reading WARC archives.

Archives hold one gzip member per record, so a reader can start at any record
and a damaged one costs no other.  Tasks write and read them as streams, one
record in memory at a time, through the file system that the folder's address
names (``file:``, ``hdfs:``, ``s3:``, ``gs:``), which all executors must share.
"""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgate.session import checkpoint_root

ID_PREFIX = "urn:record:"
GZIP = 31  # zlib's window setting for gzip framing
CHUNK = 1 << 16
ROWS_AT_ONCE = 1000
BYTES_AT_ONCE = 16 << 20

MANIFEST = "path string, n_records long, n_bytes long"
RECORDS = (
    "record_id string, record_type string, refers_to string, uri string, "
    "payload_bytes long, payload_digest string, digest_ok boolean, payload binary"
)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """One record, gzipped.  With ``refers_to`` it is a revisit: the response
    head, with the full length, stays, and the payload is left out."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to is not None else head + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{ID_PREFIX}{quote(record_id)}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if uri is not None:
        fields["WARC-Target-URI"] = quote(uri, safe=":/?#[]@!$&'()*+,;=%~")
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<{ID_PREFIX}{quote(refers_to)}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    packer = zlib.compressobj(6, zlib.DEFLATED, GZIP)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def members(stream: io.RawIOBase) -> Iterator[bytes]:
    """The contents of each gzip member, decompressed as its bytes arrive."""
    unpack, content, data = zlib.decompressobj(GZIP), [], stream.read(CHUNK)
    while data:
        content.append(unpack.decompress(data))
        data = unpack.unused_data or (b"" if unpack.eof else stream.read(CHUNK))
        if unpack.eof:
            yield b"".join(content)
            unpack, content, data = zlib.decompressobj(GZIP), [], data or stream.read(CHUNK)
    if content:
        raise ValueError("the archive ends within a record")


def parse_fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse_record(record: bytes) -> dict:
    """The record's fields, framed by Content-Length, with its digest checked."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = parse_fields(head)
    length = int(fields["content-length"])
    if not head.startswith(b"WARC/") or rest[length:] != b"\r\n\r\n":
        raise ValueError("a record does not match its Content-Length")
    http_head, _, payload = rest[:length].partition(b"\r\n\r\n")
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    revisit = fields["warc-type"] == "revisit"
    return {
        "record_id": fields["warc-record-id"].strip("<>").removeprefix(ID_PREFIX),
        "record_type": fields["warc-type"],
        "refers_to": fields["warc-refers-to"].strip("<>").removeprefix(ID_PREFIX) if revisit else None,
        "uri": fields.get("warc-target-uri"),
        "payload_bytes": int(parse_fields(http_head)["content-length"]),
        "payload_digest": digest,
        "digest_ok": None if revisit else digest == payload_digest(payload),
        "payload": None if revisit else payload,
    }


def write_archives(records: DataFrame, folder: str, archive_bytes: int = 1 << 30) -> DataFrame:
    """Writes ``records`` (record_id, uri, refers_to: string; payload: binary)
    and returns the manifest of archives, one row per file.

    A record with ``refers_to`` becomes a revisit of that record.  A null
    payload is an empty one, a null id an empty id.  Every task attempt writes
    files of its own, and only those of attempts that succeeded are in the
    manifest, so a lost executor leaves no broken or doubled records.
    """
    checkpoint_root(records.sparkSession)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base)
        file, count, size = None, 0, 0
        for batch in batches:
            for record_id, uri, refers_to, payload in batch.itertuples(index=False):
                if file is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    file, count, size = store.open_output_stream(f"{base}/{name}", compression=None), 0, 0
                data = format_record(record_id or "", uri, payload or b"", refers_to)
                file.write(data)
                count, size = count + 1, size + len(data)
                if size >= archive_bytes:
                    file.close()
                    yield pd.DataFrame({"path": [f"{folder}/{name}"], "n_records": [count], "n_bytes": [size]})
                    file = None
        if file is not None:
            file.close()
            yield pd.DataFrame({"path": [f"{folder}/{name}"], "n_records": [count], "n_bytes": [size]})

    return records.select("record_id", "uri", "refers_to", "payload").mapInPandas(write, MANIFEST).checkpoint()


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the archives named in ``path``, each archive read from
    start to end by one task.

    ``digest_ok`` tells whether a response's payload has the digest its record
    states; it is null for revisits, whose payload is null as well.  With
    ``payloads`` false payloads are checked but not returned.  An archive cut
    short or wrongly framed is an error.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [field.split()[0] for field in RECORDS.split(", ")]
        for path in (p for batch in batches for p in batch["path"]):
            store, name = fs.FileSystem.from_uri(path)
            rows, size = [], 0
            with store.open_input_stream(name, compression=None) as stream:
                for record in members(stream):
                    row = parse_record(record)
                    size += row["payload_bytes"]
                    rows.append(row if payloads else row | {"payload": None})
                    if len(rows) >= ROWS_AT_ONCE or size >= BYTES_AT_ONCE:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, size = [], 0
            yield pd.DataFrame(rows, columns=columns)

    each = archives.select("path").repartition(max(1, archives.count()))
    return each.mapInPandas(read, RECORDS)


def with_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Adds ``refers_to`` to ``pages`` (page_id: long, payload: binary): of the
    pages with equal payloads of at least ``min_bytes``, the largest page_id is
    the response and the others refer to it.

    Rows that repeat the response's own page_id are responses too, since a
    record cannot revisit itself; a page with a null id refers to the response
    of its group, if the group has any id.
    """
    digest = F.sha1("payload")
    sized = pages.filter(F.octet_length("payload") >= min_bytes)
    repeated = (
        sized.groupBy(digest.alias("_digest"))
        .agg(F.max("page_id").alias("_response"), F.count(F.lit(1)).alias("_n"))
        .filter("_n > 1")
        .select("_digest", "_response")
    )
    refers = (F.octet_length("payload") >= min_bytes) & ~F.col("page_id").eqNullSafe(F.col("_response"))
    return (
        pages.join(repeated, digest == F.col("_digest"), "left")
        .withColumn("refers_to", F.when(refers, F.col("_response")))
        .drop("_digest", "_response")
    )
