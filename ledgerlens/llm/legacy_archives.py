"""Conversion of ARC web archives to WARC 1.1.

An ARC file starts with a version block that names the fields of all later
header lines, which differ between versions 1 and 2. Each record is one such
line and as many bytes as it declares. For every record the matching WARC
record gets an identifier, an ISO timestamp, a type and digests. Of records
with equal payloads the first in archive order is stored whole, and the others
become revisits that refer to it.

Records are parsed as streams, one file per task at a time. A file read first
gives one small row per record; Spark finds the equal payloads among these, and
a second read writes the new archive.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.files import new_file, open_existing, open_new
from ledgerlens.session import ship_package, small_enough, staged

REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SEEN_SCHEMA = "path string, number long, digest string, payload_bytes long, record_id string, uri string, date string"
RECORD_SCHEMA = ("warc_type string, record_id string, uri string, date string, payload_digest string, payload_bytes long, "
                 "refers_to string, http_headers map<string, string>, warc_path string")


class ArchiveDamaged(ValueError):
    """An archive breaks off or does not follow its format."""


@dataclass
class ArcRecord:
    """One record of an ARC file: the fields of its header line and its bytes."""

    fields: dict[str, str]
    block: bytes
    head: bytes = field(init=False)
    payload: bytes = field(init=False)

    def __post_init__(self):
        end = self.block.find(b"\r\n\r\n") + 4 if self.block.startswith(b"HTTP/") else 0
        self.head, self.payload = (self.block[:end], self.block[end:]) if end >= 4 else (b"", self.block)

    @property
    def date(self) -> str:
        """The capture time in ISO form; missing digits of a short timestamp read as its start."""
        digits = (self.fields.get("Archive-date") or "").ljust(14, "0")
        if digits[4:6] == "00":
            digits = digits[:4] + "01" + digits[6:]
        if digits[6:8] == "00":
            digits = digits[:6] + "01" + digits[8:]
        try:
            return datetime.strptime(digits[:14], "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ")
        except ValueError:
            return "1970-01-01T00:00:00Z"


def open_archive(path: str):
    file = open_existing(path)
    return gzip.GzipFile(fileobj=file) if file.peek(2)[:2] == b"\x1f\x8b" else file


def read_arc(path: str) -> Iterator[ArcRecord]:
    """The records of an ARC file of version 1 or 2, plain or gzipped; the version block is not among them."""
    with open_archive(path) as file:
        names = None
        while line := file.readline():
            if not line.strip():
                continue
            values = line.decode("utf-8", "replace").rstrip("\r\n").split(" ")
            if names is None and not line.startswith(b"filedesc:"):
                raise ArchiveDamaged(f"{path} has no version block")
            try:
                block = file.read(size := int(values[-1]))
            except ValueError:
                raise ArchiveDamaged(f"{path} has a header line without a length") from None
            if len(block) < size:
                raise ArchiveDamaged(f"{path} breaks off")
            if names is None:
                names = block.decode("utf-8", "replace").split("\n")[1].split(" ")
                continue
            if len(values) != len(names):
                raise ArchiveDamaged(f"{path} has a header line of {len(values)} fields, not {len(names)}")
            yield ArcRecord(dict(zip(names, values)), block)


def record_id(path: str, number: int) -> str:
    """The same identifier each time a record is converted."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, path.rsplit('/', 1)[-1] + '#' + str(number))}>"


def _seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["path", "number", "digest", "payload_bytes", "record_id", "uri", "date"]
    for batch in batches:
        for path in batch.column("path").to_pylist():
            rows = [(path, i, hashlib.sha256(r.payload).hexdigest(), len(r.payload), record_id(path, i), r.fields["URL"], r.date)
                    for i, r in enumerate(read_arc(path))]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names=names)


def warc_record(headers: list[tuple[str, str]], block: bytes) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers)
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def _converted(record: ArcRecord, own_id: str, first: dict | None) -> bytes:
    http = bool(record.head)
    kind = "revisit" if first else "response" if http else "resource"
    block = record.head if first else record.block
    headers = [("WARC-Type", kind), ("WARC-Record-ID", own_id), ("WARC-Date", record.date), ("WARC-Target-URI", record.fields["URL"]),
               ("WARC-IP-Address", record.fields.get("IP-address", "0.0.0.0")),
               ("WARC-Payload-Digest", "sha256:" + hashlib.sha256(record.payload).hexdigest()),
               ("WARC-Block-Digest", "sha256:" + hashlib.sha256(block).hexdigest()),
               ("WARC-Payload-Length", str(len(record.payload))),
               ("Content-Type", "application/http; msgtype=response" if http else record.fields.get("Content-type", "application/octet-stream"))]
    if first:
        headers += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", first["record_id"]),
                    ("WARC-Refers-To-Target-URI", first["uri"]), ("WARC-Refers-To-Date", first["date"])]
    return warc_record(headers, block)


def _convert(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source, revisits in zip(batch.column("path").to_pylist(), batch.column("revisits").to_pylist()):
                firsts = {r["number"]: r for r in revisits or []}
                target = new_file(folder, ".warc.gz")
                with open_new(target) as out:
                    about = f"software: ledgerlens\r\nconverted-from: {source.rsplit('/', 1)[-1]}\r\n".encode()
                    out.write(gzip.compress(warc_record([("WARC-Type", "warcinfo"), ("WARC-Record-ID", record_id(source, -1)),
                                                         ("WARC-Date", "1970-01-01T00:00:00Z"), ("Content-Type", "application/warc-fields")], about), 1))
                    for number, record in enumerate(read_arc(source)):
                        out.write(gzip.compress(_converted(record, record_id(source, number), firsts.get(number)), 1))
                yield pa.RecordBatch.from_arrays([pa.array([source]), pa.array([target])], names=["arc_path", "warc_path"])
    return run


def convert_archives(archives: DataFrame, folder: str, least_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Convert the ARC files in column ``path`` to WARC files in ``folder``; returns (arc_path, warc_path).

    Payloads of at least ``least_bytes`` that equal an earlier one, by order of
    file name and place, become revisits. A damaged archive fails the job with
    its name. An archive without records gives a file with its information
    record alone, and an empty table gives no files.
    """
    ship_package(archives.sparkSession)
    paths = staged(archives.select("path").distinct())
    one_each = paths.repartition(max(1, paths.count()), "path")
    seen = staged(one_each.mapInArrow(_seen, SEEN_SCHEMA)).filter(F.col("payload_bytes") >= least_bytes)
    place = F.struct("path", "number", "record_id", "uri", "date")
    firsts = staged(seen.groupBy("digest").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1"))
    later = seen.join(small_enough(firsts), "digest").filter("number <> first.number or path <> first.path")
    revisits = later.groupBy("path").agg(F.collect_list(F.struct("number", "first.record_id", "first.uri", "first.date")).alias("revisits"))
    work = one_each.join(staged(revisits), "path", "left").select("path", "revisits")
    return staged(work.repartition(max(1, paths.count()), "path").mapInArrow(_convert(folder), "arc_path string, warc_path string"))


def read_warc(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of every record of a WARC file, plain or gzipped."""
    with open_archive(path) as file:
        while line := file.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ArchiveDamaged(f"{path} has no record where one should start")
            headers = {}
            while (line := file.readline()).strip():
                name, _, value = line.decode("utf-8", "replace").partition(":")
                headers[name.strip()] = value.strip()
            block = file.read(int(headers["Content-Length"]))
            if len(block) < int(headers["Content-Length"]):
                raise ArchiveDamaged(f"{path} breaks off")
            yield headers, block


def _http_headers(block: bytes) -> list[tuple[str, str]]:
    lines = block.partition(b"\r\n\r\n")[0].decode("utf-8", "replace").split("\r\n")[1:]
    return list({name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}.items())


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["warc_type", "record_id", "uri", "date", "payload_digest", "payload_bytes", "refers_to", "http_headers", "warc_path"]
    for batch in batches:
        for path in batch.column("warc_path").to_pylist():
            rows = []
            for headers, block in read_warc(path):
                kind, http = headers["WARC-Type"], headers.get("Content-Type", "").startswith("application/http")
                if kind == "warcinfo":
                    continue
                digest, size = headers.get("WARC-Payload-Digest", "").removeprefix("sha256:"), headers.get("WARC-Payload-Length")
                if kind != "revisit":
                    payload = block.partition(b"\r\n\r\n")[2] if http else block
                    digest, size = hashlib.sha256(payload).hexdigest(), len(payload)
                rows.append((kind, headers["WARC-Record-ID"], headers.get("WARC-Target-URI"), headers["WARC-Date"], digest,
                             int(size) if size is not None else None, headers.get("WARC-Refers-To"), _http_headers(block) if http else [], path))
            if rows:
                kinds = [pa.string()] * 5 + [pa.int64(), pa.string(), pa.map_(pa.string(), pa.string()), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names=names)


def archive_records(warcs: DataFrame) -> DataFrame:
    """One row per record of the WARC files in column ``warc_path``, information records aside.

    Digest and size are computed from the stored payload; a revisit stores none
    and states those of the record that it refers to.
    """
    ship_package(warcs.sparkSession)
    return warcs.select("warc_path").repartition(max(1, warcs.count()), "warc_path").mapInArrow(_records, RECORD_SCHEMA)
