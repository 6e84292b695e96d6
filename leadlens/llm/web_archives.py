"""Conversion of ARC web archives, versions 1 and 2, to WARC 1.1.

An ARC file starts with a version block whose second line names the fields of all
later header lines; each header line declares how many bytes follow.  The parser
walks a file by these declared lengths and never searches the contents.  What ARC
lacks and WARC demands is synthesised: a record id from the file name and offset,
an ISO timestamp from the 14 (or 12) digit one, the record type from the content,
and SHA-1 digests.  Of records with equal payloads one stays a ``response``; the
others become ``revisit`` records, which keep the HTTP head and name the response.

Archives are rows of (path, content), as Spark's ``binaryFile`` source reads them,
gzipped or not.  A file is unpacked piece by piece in one task, so memory follows
the packed size of a file and its largest record.  An empty record is kept, with
an empty payload.  A header line that can't be read is skipped up to the next good
one, and a record cut off by the end of its file is marked as truncated.  An empty
table gives no records, and other columns of the archives are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.operators.common import join_per_key

RECORD = "record_id string, type string, date string, target_uri string, ip string, content_type string, truncated boolean, payload_bytes long, payload_digest string, refers_to_uri string"
_RECORD_ARROW = pa.schema(
    [(c, pa.string()) for c in ("record_id", "type", "date", "target_uri", "ip", "content_type")]
    + [("truncated", pa.bool_()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to_uri", pa.string())]
)
_BLOCKS = ", http_head binary, payload binary"
#: Rows leave a task in batches of about this many bytes.
BATCH_BYTES = 8 << 20
#: Profile of revisit records in the WARC 1.1 standard.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEAD_END = re.compile(rb"\r?\n\r?\n")


class _Bytes:
    """Reads a file's content, unpacking gzip members as they are needed."""

    def __init__(self, content: bytes):
        self.packed, self.at, self.buffer, self.start = content, 0, bytearray(), 0
        self.member = zlib.decompressobj(31) if content[:2] == b"\x1f\x8b" else None

    def _more(self) -> bool:
        piece = self.packed[self.at : self.at + (1 << 20)]
        if not piece:
            return False
        self.at += len(piece)
        if self.member:
            data = self.member.decompress(piece)
            if self.member.eof:
                self.at -= len(self.member.unused_data)
                self.member = zlib.decompressobj(31)
            piece = data
        del self.buffer[: self.start]
        self.start = 0
        self.buffer += piece
        return True

    def take(self, n: int) -> bytes:
        """The next ``n`` bytes, or what is left."""
        while len(self.buffer) - self.start < n and self._more():
            pass
        out = bytes(self.buffer[self.start : self.start + n])
        self.start += len(out)
        return out

    def line(self) -> bytes | None:
        """The next line without its line feed; None at the end."""
        seen = 0
        while (end := self.buffer.find(b"\n", self.start + seen)) < 0:
            seen = len(self.buffer) - self.start
            if not self._more():
                return self.take(seen) if seen else None
        out = bytes(self.buffer[self.start : end])
        self.start = end + 1
        return out


def _fields(line: bytes, names: list[str]) -> dict[str, str] | None:
    """An ARC header line by field name; an address may itself hold spaces."""
    parts = line.decode("utf-8", "replace").rstrip("\r").rsplit(" ", len(names) - 1)
    if len(parts) != len(names) or not parts[-1].isdecimal() or ":" not in parts[0]:
        return None
    return dict(zip(names, parts, strict=True))


#: Header fields of the two versions, by the names that version blocks give them.
VERSION_1 = ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"]
VERSION_2 = [*VERSION_1[:4], "Result-code", "Checksum", "Location", "Offset", "Filename", "Archive-length"]


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Number, header fields and content of every record after the version block."""
    data, names, number = _Bytes(content), VERSION_1, 0
    while (line := data.line()) is not None:
        if line.startswith(b"filedesc:"):
            about = data.take(int(line.split()[-1])).split(b"\n") if line.split()[-1].isdigit() else []
            declared = about[1].decode("ascii", "replace").split() if len(about) > 1 else []
            version_2 = about[:1] and about[0].startswith(b"2")
            names = declared if declared[-1:] == ["Archive-length"] else VERSION_2 if version_2 else VERSION_1
        elif line.strip() and (fields := _fields(line, names)):
            yield number, fields, data.take(int(fields["Archive-length"]))
            number += 1


def _iso(digits: str) -> str:
    """WARC's form of an ARC date; an unreadable one becomes the first second of 1970."""
    if not re.fullmatch(r"[0-9]{12}([0-9]{2})?", digits):
        return "1970-01-01T00:00:00Z"
    d = digits.ljust(14, "0")
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:]}Z"


def digest(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _converted(path: str, content: bytes) -> Iterator[tuple]:
    for number, fields, block in arc_records(content):
        cut = _HEAD_END.search(block) if block.startswith(b"HTTP/") else None
        head, payload = (block[: cut.end()], block[cut.end() :]) if cut else (b"", block)
        yield (
            str(uuid.uuid5(uuid.NAMESPACE_URL, f"{path}#{number}")), "response" if cut else "resource", _iso(fields["Archive-date"]), fields["URL"], fields["IP-address"],
            fields["Content-type"], len(block) < int(fields["Archive-length"]), len(payload), digest(payload), None, head, payload,
        )


def _warc_fields(data: _Bytes) -> dict[str, str]:
    fields = {}
    while line := (data.line() or b"").rstrip(b"\r"):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def _stored(_path: str, content: bytes) -> Iterator[tuple]:
    data = _Bytes(content)
    while (line := data.line()) is not None:
        if not line.startswith(b"WARC/"):
            continue
        fields = _warc_fields(data)
        block = data.take(int(fields["content-length"]))
        cut = _HEAD_END.search(block) if block.startswith(b"HTTP/") else None
        head, payload = (block[: cut.end()], block[cut.end() :]) if cut else (b"", block)
        revisit = fields["warc-type"] == "revisit"
        yield (
            fields["warc-record-id"].removeprefix("<urn:uuid:").rstrip(">"), fields["warc-type"], fields["warc-date"], fields.get("warc-target-uri"), fields.get("warc-ip-address"),
            fields.get("content-type"), "warc-truncated" in fields, int(fields["payload-length"]) if revisit else len(payload),
            fields["warc-payload-digest"].removeprefix("sha1:") if revisit else digest(payload), fields.get("warc-refers-to-target-uri"), head, payload,
        )


def _parser(read, blocks: bool):
    """A task that turns archive rows into record rows, with or without their contents."""
    schema = pa.schema([*_RECORD_ARROW, pa.field("http_head", pa.binary()), pa.field("payload", pa.binary())]) if blocks else _RECORD_ARROW

    def run(batches):
        rows, held = [], 0
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
                for row in read(path.as_py(), content.as_py() or b""):
                    rows.append(row[: len(schema)])
                    held += 500 + (len(row[-1]) + len(row[-2]) if blocks else 0)
                    if held > BATCH_BYTES:
                        yield _batch(rows, schema)
                        rows, held = [], 0
        if rows:
            yield _batch(rows, schema)

    return run


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def read_arc(archives: DataFrame, blocks: bool = True) -> DataFrame:
    """Every record of ARC files with its WARC fields; contents too unless ``blocks`` is off."""
    return archives.select("path", "content").mapInArrow(_parser(_converted, blocks), RECORD + _BLOCKS * blocks)


def with_revisits(archives: DataFrame, first: Column | None = None) -> DataFrame:
    """Records of ARC files; of equal payloads, the response with the lowest ``first`` stays one.

    ``first`` is an expression over record columns, by default the date; ties go to
    the smaller record id.  Only digests are grouped, so copies cost no memory.
    """
    first = F.col("date") if first is None else first
    records = read_arc(archives).withColumn("_order", first)
    index = read_arc(archives, blocks=False).where("type = 'response'").withColumn("_order", first)
    same = index.groupBy("payload_digest").agg(
        F.count("*").alias("_copies"), F.min(F.struct("_order", "record_id", "target_uri", "date")).alias("_kept")
    ).where("_copies > 1")
    joined = join_per_key(records, same, "payload_digest", "_copies")
    again = F.coalesce((F.col("type") == "response") & (F.col("record_id") != F.col("_kept.record_id")), F.lit(False))
    return joined.select(
        *[c for c in records.columns if c not in ("type", "refers_to_uri", "payload", "_order")],
        F.when(again, "revisit").otherwise(F.col("type")).alias("type"),
        *[F.when(again, F.col(f"_kept.{c}")).alias(f"refers_to_{a}") for c, a in (("record_id", "id"), ("target_uri", "uri"), ("date", "date"))],
        F.when(~again, F.col("payload")).alias("payload"),
    )


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as gzipped WARC files; a revisit is stored without its payload.

    Spark's text writer puts the two line ends after each record that WARC asks for.
    """
    revisit = F.col("type") == "revisit"
    block = F.concat("http_head", F.coalesce("payload", F.lit(b"")))
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.col("type")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), "record_id", F.lit(">"))),
        line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", F.col("target_uri")),
        line("WARC-IP-Address", F.when(F.col("ip").rlike(r"[.:]") , F.col("ip"))),
        line("WARC-Block-Digest", F.when(~revisit & (F.octet_length("http_head") == 0), F.concat(F.lit("sha1:"), "payload_digest"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("WARC-Truncated", F.when(F.col("truncated"), "unspecified")),
        line("WARC-Profile", F.when(revisit, SAME_PAYLOAD)),
        line("WARC-Refers-To", F.concat(F.lit("<urn:uuid:"), "refers_to_id", F.lit(">"))),
        line("WARC-Refers-To-Target-URI", F.col("refers_to_uri")),
        line("WARC-Refers-To-Date", F.col("refers_to_date")),
        line("Payload-Length", F.when(revisit, F.col("payload_bytes").cast("string"))),
        line("Content-Type", F.when(F.octet_length("http_head") > 0, "application/http; msgtype=response").otherwise(F.col("content_type"))),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
    )
    text = F.concat(head.cast("binary"), block).cast("string")
    records.select(text.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def read_warc(spark: SparkSession, path: str, blocks: bool = True) -> DataFrame:
    """Records of a folder of WARC files; digests of stored payloads are computed anew."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("path", "content").mapInArrow(_parser(_stored, blocks), RECORD + _BLOCKS * blocks)
