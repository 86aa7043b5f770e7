"""Conversion of legacy ARC web archives to WARC.

An ARC file starts with a version record whose second line names the version; the
header line of every record has 5 fields in version 1 and 10 in version 2, the
last of which is the length of what follows. Each file becomes one WARC file. What
WARC asks for and ARC lacks is made up from the record: its identifier from file
and position, its type from address and content, its digests from its bytes.

Only addresses, digests and orders of records travel between tasks. Content is read
where it is written, so a file needs no more memory than its largest record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.frames import deal, groups, shared_folder, store
from starloom.runtime import scratch_path

_FIELDS = {b"1": 5, b"2": 10}
_HEADER_END = re.compile(rb"\r?\n\r?\n")


class ArcRecord(NamedTuple):
    """One record: its header fields, the HTTP header if it has one, and the rest of its content."""

    url: str
    ip: str
    date: str
    kind: str
    header: bytes
    payload: bytes


def digest(content: bytes) -> str:
    """Base32 SHA-1, as web archives write it."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def open_archive(path: str, mode: str = "r") -> BinaryIO:
    """A file on any shared file system for reading ("r") or writing ("w"), gzipped if its name ends in .gz."""
    files, inner = shared_folder(path)
    stream = files.open_input_stream(inner, compression=None) if mode == "r" else files.open_output_stream(inner, compression=None)
    if path.endswith(".gz"):
        return gzip.GzipFile(fileobj=stream, mode=mode + "b", compresslevel=1, mtime=0)
    return io.BufferedReader(stream) if mode == "r" else stream


def _line(file: BinaryIO) -> bytes:
    """The next line that is not empty; b"" at the end."""
    while (line := file.readline()) in (b"\n", b"\r\n"):
        pass
    return line


def read_arc(file: BinaryIO) -> Iterator[ArcRecord]:
    """The records of an ARC file of version 1 or 2, the version record first."""
    fields = 5
    while line := _line(file):
        parts = line.rstrip(b"\r\n").rsplit(b" ", fields - 1)
        if len(parts) != fields or not parts[-1].isdigit():
            raise ValueError(f"not an ARC record header: {line[:200]!r}")
        content = file.read(int(parts[-1]))
        if len(content) != int(parts[-1]):
            raise ValueError(f"the record of {parts[0][:200]!r} ends early")
        if parts[0].startswith(b"filedesc:"):
            fields = _FIELDS[content.split(b" ", 1)[0]]
        end = _HEADER_END.search(content) if content.startswith(b"HTTP/") else None
        cut = end.end() if end else 0
        yield ArcRecord(*(x.decode("utf-8", "replace") for x in parts[:4]), content[:cut], content[cut:])


def _warc_record(record: ArcRecord, name: str, place: int, payload_digest: str, refers_to: str | None) -> bytes:
    """A WARC record; ``refers_to`` makes it a revisit, which leaves the payload out."""
    block = record.header if refers_to else record.header + record.payload
    if record.url.startswith("filedesc:"):
        kind, content = "warcinfo", "text/plain"
    elif record.header:
        kind, content = "revisit" if refers_to else "response", "application/http;msgtype=response"
    else:
        kind, content = "resource", record.kind
    day = record.date.ljust(14, "0")
    lines = [
        "WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: {record_id(name, place)}",
        f"WARC-Date: {day[:4]}-{day[4:6]}-{day[6:8]}T{day[8:10]}:{day[10:12]}:{day[12:14]}Z",
        f"WARC-Block-Digest: sha1:{digest(block)}", f"Content-Type: {content}", f"Content-Length: {len(block)}",
    ]
    if kind != "warcinfo":
        lines += [f"WARC-Target-URI: {record.url}", f"WARC-IP-Address: {record.ip}", f"WARC-Payload-Digest: sha1:{payload_digest}"]
    if refers_to:
        lines += [f"WARC-Refers-To: {refers_to}", "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def record_id(name: str, place: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{place}')}>"


def list_arc_records(files: DataFrame) -> DataFrame:
    """Address, place, HTTP header and payload digest of every record in the ARC files of column ``path``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["path", "place", "url", "header", "digest"]
        for batch in batches:
            for path in batch["path"].to_pylist():
                rows = []
                with open_archive(path) as file:
                    for place, record in enumerate(read_arc(file)):
                        if place:
                            rows.append((path, place, record.url, record.header.decode("latin-1"), digest(record.payload)))
                        if len(rows) == 1000:
                            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names)
                            rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names)

    return deal(files.select("path"), "path", files).mapInArrow(scan, "path string, place bigint, url string, header string, digest string")


def convert_archives(files: DataFrame, order: Column, folder: str | None = None) -> DataFrame:
    """Write a WARC file for each ARC file and return the names of both: arc, path.

    Of HTTP records with equal payloads, the one with the highest ``order`` (an
    expression over url, header, path and place, unique and not null) keeps it; the
    others become revisits of it. Records without an HTTP header become resources.
    A task writes under a name of its own, so a repeated one does no harm. A table
    without files gives no names.
    """
    folder = folder or scratch_path(files.sparkSession, "warc")
    records = store(list_arc_records(files).withColumn("order", order), "records").where("header != ''")
    last = records.groupBy("digest").agg(F.max(F.struct("order", "path", "place")).alias("last"), F.count("*").alias("n")).where("n > 1")
    revisits = records.join(last, "digest").where(F.struct("path", "place") != F.struct("last.path", "last.place"))
    revisits = revisits.select("path", "place", F.col("last.path").alias("to_path"), F.col("last.place").alias("to_place"))
    none = files.select("path", F.lit(None).cast("bigint").alias("place"), F.lit(None).cast("string").alias("to_path"), F.lit(None).cast("bigint").alias("to_place"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, inner = shared_folder(folder)
        out.create_dir(inner, recursive=True)
        for group in groups(batches, "path"):
            arc = group["path"][0].as_py()
            refers = {x["place"]: record_id(x["to_path"], x["to_place"]) for x in group.to_pylist() if x["place"] is not None}
            path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
            with open_archive(arc) as file, open_archive(path, "w") as warc:
                for place, record in enumerate(read_arc(file)):
                    warc.write(_warc_record(record, arc, place, digest(record.payload), refers.get(place)))
            yield pa.RecordBatch.from_arrays([pa.array([arc]), pa.array([path])], ["arc", "path"])

    dealt = deal(none.unionByName(revisits), "path", files).sortWithinPartitions("path", "place")
    return store(dealt.mapInArrow(write, "arc string, path string"), "archives")


def read_warc(files: DataFrame) -> DataFrame:
    """The records of the WARC files of column ``path``: fields (a map), header (HTTP), payload and its digest.

    The digest is taken from the payload as read, not from the record's fields. A table
    without files gives no records.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["fields", "header", "payload", "digest"]
        kinds = [pa.map_(pa.string(), pa.string()), pa.string(), pa.binary(), pa.string()]
        for batch in batches:
            for path in batch["path"].to_pylist():
                rows, held = [], 0
                with open_archive(path) as file:
                    while _line(file):
                        fields = {}
                        while line := file.readline().rstrip(b"\r\n"):
                            name, _, value = line.decode().partition(":")
                            fields[name] = value.strip()
                        block = file.read(int(fields["Content-Length"]))
                        end = _HEADER_END.search(block) if block.startswith(b"HTTP/") else None
                        cut = end.end() if end else 0
                        rows.append((list(fields.items()), block[:cut].decode("latin-1"), block[cut:], digest(block[cut:])))
                        held += len(block)
                        if held > 4 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)

    return deal(files.select("path"), "path", files).mapInArrow(scan, "fields map<string,string>, header string, payload binary, digest string")
