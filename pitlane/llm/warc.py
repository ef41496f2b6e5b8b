"""WARC archives of web pages: written, made seekable, and read back by offset.

Tools often write an archive as one gzip stream, which can only be read from its start. The
normaliser inflates such a file once, writes every record as a gzip member of its own, and
puts an index of offsets beside the file, so that any record can be read alone. Archives go
through ``pyarrow.fs``, which knows local, HDFS and object stores. Each attempt of a task
writes files of its own and names them in its rows, so a repeated task leaves no double records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.texts import read
from pitlane.runtime import materialize, parallelism, run_folder, ship_library

CRLF = b"\r\n"
READ_BYTES = 1 << 20
ARCHIVE_BYTES = 256 << 20


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI or a local path."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def record(page: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A response with its payload, or a revisit of an earlier page with the HTTP header only.

    A page without an id gets a random record id.
    """
    name = f"urn:page:{page}" if page is not None else uuid.uuid4().urn
    digest = base64.b32encode(hashlib.sha1(payload).digest())
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    head = [b"WARC/1.1", b"WARC-Type: " + (b"revisit" if refers_to is not None else b"response"),
            b"WARC-Record-ID: <%s>" % name.encode(), b"WARC-Date: " + date.encode(),
            b"Content-Type: application/http; msgtype=response", b"WARC-Payload-Digest: sha1:" + digest,
            b"Content-Length: %d" % len(block)]
    if url:
        # white space and control characters would end the header line
        head.append(b"WARC-Target-URI: " + re.sub(rb"[\x00-\x20\x7f]", lambda m: b"%%%02X" % m[0][0], url.encode()))
    if refers_to is not None:
        head += [b"WARC-Refers-To: <urn:page:%s>" % refers_to.encode(),
                 b"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return CRLF.join([*head, b"", block, b"", b""])


def inflated(file: io.IOBase) -> Iterator[bytes]:
    """The content of a gzip file, of one member or many, piece by piece."""
    stream, waiting = zlib.decompressobj(31), b""
    while data := waiting or file.read(READ_BYTES):
        yield stream.decompress(data, READ_BYTES)
        waiting = stream.unconsumed_tail
        if stream.eof:
            waiting, stream = stream.unused_data, zlib.decompressobj(31)


def records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and bytes of each record of an inflated archive; memory holds one record at a time."""
    held = bytearray()
    for piece in pieces:
        held += piece
        while (end := held.find(CRLF * 2)) >= 0:
            fields = dict(line.split(": ", 1) for line in held[:end].decode().split("\r\n")[1:])
            size = end + 4 + int(fields["Content-Length"]) + 4
            if len(held) < size:
                held += b"".join(_until(pieces, size - len(held)))
            yield fields, bytes(held[:size])
            del held[:size]
    if held:
        raise ValueError("the archive ends inside a record")


def _until(pieces: Iterator[bytes], missing: int) -> Iterator[bytes]:
    while missing > 0:
        piece = next(pieces, None)
        if piece is None:
            raise ValueError("the archive ends inside a record")
        missing -= len(piece)
        yield piece


def normalise(store: fs.FileSystem, source: str, target: str) -> int:
    """Rewrite an archive with a gzip member for each record, and its index to ``target`` + ``.idx``."""
    count = offset = 0
    with store.open_input_stream(source, compression=None) as file, store.open_output_stream(target, compression=None) as out, \
            store.open_output_stream(f"{target}.idx", compression=None) as index:
        for fields, whole in records(inflated(file)):
            member = gzip.compress(whole, 6, mtime=0)
            out.write(member)
            index.write(json.dumps({"id": fields["WARC-Record-ID"], "offset": offset, "length": len(member)}).encode() + b"\n")
            offset += len(member)
            count += 1
    return count


def read_record(file, offset: int, length: int) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of the record at an offset."""
    file.seek(offset)
    head, http, payload = gzip.decompress(file.read(length)).split(CRLF * 2, 2)
    fields, own = (dict(x.split(": ", 1) for x in part.decode().split("\r\n")[1:]) for part in (head, http))
    return fields, own, payload[:-4] if fields["WARC-Type"] == "response" else b""


def link_revisits(pages: DataFrame, least: int) -> DataFrame:
    """Add ``refers_to``: of pages with an equal payload of at least ``least`` bytes, the smallest id, null for that page.

    Equal payloads meet as a partial aggregate, one row per digest and task.
    """
    named = pages.withColumn("digest", F.when(F.octet_length("payload") >= least, F.sha2("payload", 256)))
    first = named.where("digest IS NOT NULL").groupBy("digest").agg(F.min("page_id").alias("first"))
    keyed = named.select("page_id", "digest").join(first, "digest").where("first < page_id").select(
        "page_id", F.col("first").alias("refers_to")).distinct()
    return pages.join(keyed, "page_id", "left")


def write_archives(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Write ``page_id, url, payload, refers_to`` as one-stream gzip archives; a row per file with ``archive``."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = open_store(folder)
        store.create_dir(root)
        out, size, path = None, 0, ""
        for batch in batches:
            for row in batch.itertuples():
                if out is None or size > ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                        yield pd.DataFrame({"archive": [path]})
                    path, size = f"{root}/{uuid.uuid4().hex}.stream.warc.gz", 0
                    out = store.open_output_stream(path, compression="gzip")
                out.write(record(row.page_id, row.url, bytes(row.payload), row.refers_to, date))
                size += len(row.payload)
        if out is not None:
            out.close()
            yield pd.DataFrame({"archive": [path]})

    # ids travel as text, since pandas would turn those of a batch with a null into inexact numbers
    named = pages.select(F.col("page_id").cast("string"), "url", "payload", F.col("refers_to").cast("string"))
    return named.mapInPandas(write, "archive string")


def archive_pages(pages: DataFrame, folder: str, least: int = 0, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Archive ``page_id, url, payload`` under ``folder`` and return ``archive``, the path of each seekable file.

    Of equal payloads of at least ``least`` bytes, the page with the smallest id keeps the payload and
    the others refer to it. A null payload counts as empty. A page with a null id is always written with its payload, and no
    page refers to it. Rows that share an id each have their record.
    """
    ship_library(pages.sparkSession)
    pages = pages.select("page_id", "url", F.coalesce("payload", F.lit(b"")).alias("payload"))
    streams = materialize(write_archives(link_revisits(pages, least), folder, date), "warc-streams")

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = open_store(folder)
        for batch in batches:
            for source in batch["archive"]:
                target = source.replace(".stream.", f".{uuid.uuid4().hex[:8]}.")
                yield pd.DataFrame({"archive": [target], "records": [normalise(store, source, target)]})

    spread = streams.repartition(parallelism(pages.sparkSession), "archive")
    return materialize(spread.mapInPandas(rewrite, "archive string, records long"), "warc-archives")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Every record of the archives, each read alone at the offset that the index beside its file gives."""
    ship_library(archives.sparkSession)

    def load(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = open_store(folder)
        for batch in batches:
            for path in batch["archive"]:
                with store.open_input_file(path) as file, store.open_input_stream(f"{path}.idx", compression=None) as index:
                    rows, size = [], 0
                    for entry in map(json.loads, io.TextIOWrapper(index)):
                        fields, http, payload = read_record(file, entry["offset"], entry["length"])
                        number = lambda name, fields=fields: int(fields[name][10:-1]) if "<urn:page:" in fields.get(name, "") else None
                        rows.append((number("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"],
                                     number("WARC-Refers-To"), int(http["Content-Length"]),
                                     fields["WARC-Payload-Digest"].removeprefix("sha1:"), payload))
                        size += len(payload)
                        if size > 16 * READ_BYTES:
                            yield _frame(rows)
                            rows, size = [], 0
                    yield _frame(rows)

    return archives.repartition(parallelism(archives.sparkSession), "archive").mapInPandas(
        load, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"], dtype=object)
    return frame.astype({"page_id": "Int64", "refers_to": "Int64"})


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read the archives back, and return what they say of each page."""
    pages = read(spark, root, "pages").select("page_id", "url", F.encode("html", "UTF-8").alias("payload"))
    folder = run_folder(spark, "warc")
    return read_archives(archive_pages(pages, folder), folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
