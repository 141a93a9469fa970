"""Write and read WARC archives with one gzip member per record.

The reader is sequential: it inflates a member piece by piece, takes as many
bytes as the record's Content-Length says, and checks the payload digest on the
way. It never holds more than one piece of a record unless payloads are asked
for.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargegrid.llm.files import create, open_fs
from chargegrid.llm.staging import staged

PIECE = 1 << 18
ARCHIVE_BYTES = 1 << 30
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "record_id string, record_type string, target_uri string, payload_bytes long, payload_digest string, refers_to string, verified boolean"


def _member(row: dict, date: str) -> bytes:
    """One record as a gzip member; a revisit carries the HTTP header only."""
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    fields = [("WARC-Type", row["record_type"]), ("WARC-Record-ID", f"<{row['record_id']}>"), ("WARC-Date", date),
              ("WARC-Target-URI", None if row["target_uri"] is None else quote(row["target_uri"], safe="!#$%&'()*+,/:;=?@[]~")),
              ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(row["sha1"])).decode()),
              ("WARC-Refers-To", row["refers_to"] and f"<{row['refers_to']}>"),
              ("WARC-Profile", PROFILE if row["refers_to"] else None),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(http) + len(payload))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields if v is not None) + "\r\n"
    pack = zlib.compressobj(wbits=31)
    return b"".join((pack.compress(head.encode()), pack.compress(http), pack.compress(payload), pack.compress(b"\r\n\r\n"), pack.flush()))


def write_archives(records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per row and return the table of archives (``path``, ``records``).

    ``records`` has ``record_id``, ``record_type``, ``target_uri``, ``payload``
    (binary, null for revisits), ``payload_bytes``, ``sha1`` (of the
    whole payload, in hex) and ``refers_to`` (the record that a revisit
    repeats). Each task starts a new archive after a gigabyte.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, fs, out, count = None, None, None, 0
        for batch in batches:
            for row in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                if out is None:
                    path, fs, out = create(f"{folder}/archives", ".warc.gz")
                out.write(_member(row, date))
                count += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})
                    out, count = None, 0
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})

    columns = ["record_id", "record_type", "target_uri", "payload", "payload_bytes", "sha1", "refers_to"]
    return staged(records.select(*columns).mapInArrow(run, "path string, records long"), folder, "archive_list")


class _Archive:
    """The bytes of an archive, one gzip member after the other."""

    def __init__(self, stream):
        self.stream, self.rest, self.member, self.ready = stream, b"", None, b""

    def next_member(self) -> bool:
        """Start the next member; false at the end of the archive."""
        self.rest = self.rest or self.stream.read(PIECE)
        self.member = zlib.decompressobj(31)
        return bool(self.rest)

    def read(self, most: int) -> bytes:
        """Up to ``most`` bytes of this member, none at its end."""
        while not self.ready and not self.member.eof:
            self.rest = self.rest or self.stream.read(PIECE)
            if not self.rest:
                raise ValueError("archive ends inside a record")
            self.ready = self.member.decompress(self.rest, PIECE)
            self.rest = self.member.unused_data if self.member.eof else self.member.unconsumed_tail
        out, self.ready = self.ready[:most], self.ready[most:]
        return out

    def header(self, left: int | None = None) -> tuple[list[str], int]:
        """Lines up to the next empty one, ``left`` bytes away at most if it is given, and how many bytes they took."""
        found, end = bytearray(), -1
        while end < 0:
            more = self.read(4096 if left is None else min(4096, left - len(found)))
            if not more:
                raise ValueError("record header does not end")
            found += more
            end = found.find(b"\r\n\r\n", max(0, len(found) - len(more) - 3))
        self.ready = bytes(found[end + 4:]) + self.ready
        return found[:end].decode("utf-8", "replace").split("\r\n"), end + 4


def _fields(lines: list[str]) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}


def read_records(stream, payload: bool = False) -> Iterator[dict]:
    """Records of one archive in order; raises ValueError where the framing is broken.

    ``verified`` tells whether the payload has the digest its header states; it
    is null for revisits, whose payload lies elsewhere.
    """
    archive = _Archive(stream)
    while archive.next_member():
        lines, _ = archive.header()
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"not a WARC record: {lines[0][:40]!r}")
        warc = _fields(lines)
        left = int(warc["content-length"])
        http, used = archive.header(left)
        left -= used
        digest, size, kept = hashlib.sha1(usedforsecurity=False), 0, []
        while size < left:
            piece = archive.read(min(PIECE, left - size))
            if not piece:
                raise ValueError(f"record {warc['warc-record-id']} is shorter than its Content-Length")
            digest.update(piece)
            size += len(piece)
            if payload:
                kept.append(piece)
        end = b""
        while more := archive.read(8):
            end += more
        if end != b"\r\n\r\n":
            raise ValueError(f"record {warc['warc-record-id']} does not end after its Content-Length")
        revisit, stated = warc["warc-type"] == "revisit", warc["warc-payload-digest"].removeprefix("sha1:")
        yield {"record_id": warc["warc-record-id"].strip("<>"), "record_type": warc["warc-type"], "target_uri": warc.get("warc-target-uri"),
               "payload_bytes": int(_fields(http)["content-length"]), "payload_digest": stated,
               "refers_to": warc["warc-refers-to"].strip("<>") if "warc-refers-to" in warc else None,
               "verified": None if revisit else base64.b32encode(digest.digest()).decode() == stated} | ({"payload": b"".join(kept)} if payload else {})


def read_archives(spark: SparkSession, archives: DataFrame, payload: bool = False) -> DataFrame:
    """All records of the archives in column ``path``, each archive read by one task."""
    schema = RECORD + ", payload binary" * payload
    names = [f.split()[0] for f in schema.split(", ")]
    types = dict(zip(names, (pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.bool_(), pa.binary()), strict=False))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                fs, inner = open_fs(path)
                rows, size = [], 0
                with fs.open_input_stream(inner, compression=None) as stream:
                    for row in read_records(stream, payload):
                        rows.append(row)
                        size += len(row.get("payload", b"")) + 500
                        if size > PIECE * 16:
                            yield pa.RecordBatch.from_pylist(rows, pa.schema(types))
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, pa.schema(types))

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(run, schema)


def archive_pages(pages: DataFrame, folder: str, key: str = "page_id", least: int = 0) -> DataFrame:
    """Write a record for every page and return the table of archives.

    ``pages`` has ``key`` (a long), ``url`` and ``html``; a null html is an empty
    payload. Of pages with equal payloads of at least ``least`` bytes, the one
    with the smallest key is stored as a response and the others as revisits of
    it; smaller payloads are always stored. An empty table gives no archives.
    """
    whole = pages.select(F.col(key).alias("id"), F.col("url").alias("target_uri"),
                         F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")).withColumns(
        {"payload_bytes": F.octet_length("payload").cast("long"), "sha1": F.sha1("payload")})
    first = staged(whole.where(F.col("payload_bytes") >= least).groupBy("sha1").agg(F.min("id").alias("first"), F.count("*").alias("times"))
                   .where("times > 1").select("sha1", "first"), folder, "repeated")
    known = whole.join(first, "sha1", "left").withColumn("again", F.coalesce(F.col("first") != F.col("id"), F.lit(False)))
    name = F.concat(F.lit("urn:page:"), F.col("id").cast("string"))
    return write_archives(known.select(
        name.alias("record_id"), F.when(F.col("again"), "revisit").otherwise("response").alias("record_type"), "target_uri",
        F.when(~F.col("again"), F.col("payload")).alias("payload"), "payload_bytes", "sha1",
        F.when(F.col("again"), F.concat(F.lit("urn:page:"), F.col("first").cast("string"))).alias("refers_to")), folder)
