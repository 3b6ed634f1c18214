"""Web archives (WARC): writing pages, giving every record its own gzip member, and reading by index.

Many archives arrive as one gzip stream over the whole file, which can only be
read from the start.  ``normalise_archives`` inflates each such stream once,
compresses every record on its own and writes an index of offsets beside the
file, after which any record can be read alone.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARK = b"WARC/1."
BREAK = b"\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "offset long, length long, record_id string, type string, complete boolean"
RECORDS = (
    "page_id long, url string, record_type string, refers_to long, "
    "payload_digest string, payload_bytes long, payload string"
)
#: Payload bytes that one batch of read records holds at most, beyond its last record.
BATCH_BYTES = 8 << 20


def _base32(digests: pd.Series) -> pd.Series:
    """Hexadecimal digests in the base-32 form that archives use."""
    return digests.map(lambda x: base64.b32encode(bytes.fromhex(x)).decode())


def write_archives(pages: DataFrame, target: str, captured: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record for each row of ``pages`` (page_id, url, html), as gzip streams over whole files.

    Of pages with equal payloads the one with the largest page_id is written
    as a response; the others are revisits that refer to it and carry no
    payload.  A null html is an empty payload.  Pages without a page_id are
    responses unless another page has their payload.  White space
    in urls is percent-encoded; a null url is left out.
    """
    text = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", text.alias("html"), F.sha1(text.cast("binary")).alias("digest"))
    first = rows.groupBy("digest").agg(F.max("page_id").alias("original"))
    joined = rows.join(first, "digest")
    revisit = F.coalesce(F.col("original") != F.col("page_id"), F.col("original").isNotNull())
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("html").cast("string"),
        F.lit("\r\n\r\n"),
    )
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("none")), F.lit(">\r\n"))
    url = F.col("url")
    for character in " \t\r\n":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "),
        name(F.col("page_id")),
        F.lit(f"WARC-Date: {captured}\r\n"),
        F.coalesce(F.concat(F.lit("WARC-Target-URI: "), url, F.lit("\r\n")), F.lit("")),
        F.lit("WARC-Payload-Digest: sha1:"),
        F.pandas_udf(_base32, "string")("digest"),
        F.lit("\r\n"),
        F.when(revisit, F.concat(F.lit(f"WARC-Profile: {PROFILE}\r\nWARC-Refers-To: "), name(F.col("original")))).otherwise(""),
        F.lit("Content-Type: application/http;msgtype=response\r\nContent-Length: "),
        F.octet_length("block").cast("string"),
        F.lit("\r\n\r\n"),
    )
    # The line end that the text writer adds completes the record's closing blank lines.
    records = joined.withColumn("block", block).select(F.concat(head, F.col("block"), F.lit("\r\n\r")).alias("value"))
    records.write.option("compression", "gzip").option("lineSep", "\n").text(target)


def _fields(head: bytes) -> dict[str, str]:
    """Header lines by lower-case name."""
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, _, v in lines}


def _records(pieces: Iterator[bytes]) -> Iterator[tuple[bytes, bool]]:
    """Whole records from a stream cut at every ``MARK``; a mark inside a record is put back.

    The length in a record's header decides where it ends.  The last record of
    a broken file is given as far as it goes, marked incomplete.
    """
    held, need = bytearray(), 0
    for piece in pieces:
        if held:
            held += MARK + piece
        elif piece[1:2] == b"." or piece[:1].isdigit():
            held, need = bytearray(MARK + piece), 0
        else:
            continue
        if not need:
            end = held.find(BREAK)
            if end < 0:
                continue
            need = end + len(BREAK) + int(_fields(bytes(held[:end])).get("content-length", 0))
        if len(held) >= need:
            yield bytes(held[:need]) + BREAK, True
            held = bytearray()
    if held:
        yield bytes(held), False


def _normalise(target: str):
    def write(name: str, pieces: Iterator[bytes]) -> int:
        from pyarrow import fs

        store, folder = fs.FileSystem.from_uri(target)
        attempt = f"{folder}/.{name}-{uuid.uuid4().hex}"
        offset = count = 0
        with store.open_output_stream(f"{attempt}.gz", compression=None) as out, store.open_output_stream(
            f"{attempt}.json", compression=None
        ) as index:
            for record, complete in _records(pieces):
                pack = zlib.compressobj(6, zlib.DEFLATED, 31)
                member = pack.compress(record) + pack.flush()
                head = _fields(record[: record.find(BREAK)])
                entry = {
                    "offset": offset,
                    "length": len(member),
                    "record_id": head.get("warc-record-id"),
                    "type": head.get("warc-type"),
                    "complete": complete,
                }
                out.write(member)
                index.write(json.dumps(entry).encode() + b"\n")
                offset += len(member)
                count += 1
        # Whole files appear under their final names; a repeated task replaces them by equal ones.
        store.move(f"{attempt}.gz", f"{folder}/{name}.warc.gz")
        store.move(f"{attempt}.json", f"{folder}/{name}.index.json")
        return count

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((path, piece) for b in batches for path, piece in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
        row = next(rows, None)
        while row:
            path = row[0]

            def same() -> Iterator[bytes]:
                nonlocal row
                while row and row[0] == path:
                    yield row[1]
                    row = next(rows, None)

            name = re.sub(r"(\.(txt|warc))?\.gz$", "", path.rsplit("/", 1)[-1])
            count = write(name, same())
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([count], pa.int64())], names=["name", "records"])

    return normalise


def normalise_archives(spark: SparkSession, source: str, target: str) -> int:
    """Rewrite every archive of folder ``source`` record by record into ``target``; returns the number of records.

    Each file is read as one stream by one task, which holds a record at a
    time, and becomes ``<name>.warc.gz`` with ``<name>.index.json`` beside it.
    File names must differ.  ``target`` is a new folder that all executors share.
    """
    from pyarrow import fs

    store, folder = fs.FileSystem.from_uri(target)
    store.create_dir(folder, recursive=True)
    pieces = spark.read.option("lineSep", MARK.decode()).text(source)
    rows = pieces.select(F.col("_metadata.file_path").alias("path"), F.col("value").cast("binary"))
    return rows.mapInArrow(_normalise(target), "name string, records long").agg(F.sum("records")).first()[0] or 0


def _page(name: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", name or "")
    return int(found[1]) if found else None


def _read(target: str, payloads: bool):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        store, folder = fs.FileSystem.from_uri(target)
        name, file, out, size = None, None, [], 0
        fields = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string()]
        pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=fields)
        for batch in batches:
            for archive, offset, length in zip(*(batch.column(k).to_pylist() for k in range(3))):
                if archive != name:
                    name, file = archive, store.open_input_file(f"{folder}/{archive}.warc.gz")
                file.seek(offset)
                record = zlib.decompress(file.read(length), 31)
                end = record.find(BREAK)
                head = _fields(record[:end])
                block = record[end + len(BREAK) : len(record) - len(BREAK)]
                cut = block.find(BREAK)
                http, payload = _fields(block[:cut]), block[cut + len(BREAK) :]
                digest, count = head.get("warc-payload-digest", "").removeprefix("sha1:"), int(http.get("content-length", 0))
                if head["warc-type"] == "response":
                    digest, count = base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
                out.append(
                    (
                        _page(head.get("warc-record-id")),
                        head.get("warc-target-uri"),
                        head["warc-type"],
                        _page(head.get("warc-refers-to")),
                        digest,
                        count,
                        payload.decode("utf-8", "replace") if payloads and head["warc-type"] == "response" else None,
                    )
                )
                size += len(payload) if payloads else 200
                if size > BATCH_BYTES:
                    yield pack(out)
                    out, size = [], 0
        if out:
            yield pack(out)

    return read


def read_archives(spark: SparkSession, target: str, payloads: bool = True) -> DataFrame:
    """One row for each complete record of normalised archives, read through their indexes.

    Columns: page_id, url, record_type (response or revisit), refers_to,
    payload_digest (base-32 SHA-1), payload_bytes and payload.  Digest and size
    of a revisit are those of the full payload it stands for; its payload is
    null, as are all if ``payloads`` is false.
    """
    index = spark.read.schema(INDEX).json(f"{target}/*.index.json").where("complete")
    places = index.select(F.regexp_replace("_metadata.file_name", r"\.index\.json$", "").alias("archive"), "offset", "length")
    # Each index lists its archive in order, so the files' own splits are the tasks.
    return places.mapInArrow(_read(target, payloads), RECORDS)
