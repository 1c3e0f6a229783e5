"""Web archives (WARC): write pages, give every record its own gzip member, read back.

Pages are first written as text files that Spark compresses whole: one gzip
stream over many records, which readers can only open from the start. The
normaliser inflates such a file once, rewrites each record as a member of its
own and keeps an index of where each record lies, so that any single record
can be read later.

Spark's own writers make all files, so a lost executor or a repeated task
leaves nothing half-written, and any storage that Spark can write to will do.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import zlib
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from impcast.llm.text import ship_package
from impcast.runtime import cut_lineage, scratch_path

#: Payloads from this size on are stored once; later equal ones only refer to the first.
REVISIT_BYTES = 100

#: Pages have no capture time of their own, so records carry this one unless told otherwise.
NO_DATE = "1970-01-01T00:00:00Z"

#: Ends each record.
RECORD_END = "\r\n\r\n"

_LEVEL = 6
_CHUNK = 1 << 20
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX_SCHEMA = "offset long, length long, type string, record_id string, target string, payload_digest string"
RECORD_SCHEMA = (
    "record_id string, type string, target string, refers_to string, payload_bytes long, payload_digest string, payload binary"
)


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def page_id(record_id: Column) -> Column:
    """The page that a record's id was made from."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def page_records(pages: DataFrame, date: str = NO_DATE) -> DataFrame:
    """``record``: the text of one WARC record for each row of ``pages``
    (``page_id``, ``url``, ``html``), without the end of the record.

    Of equal payloads of at least ``REVISIT_BYTES`` bytes, the page with the
    smallest id is a response and the others revisit it. Rows that repeat that
    id are responses too. A null ``html`` is an empty payload, a null ``url``
    leaves the target out, and a null id ranks after all others.
    """
    pages = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
    )
    digest = F.sha2(F.col("html").cast("binary"), 256)
    large = F.octet_length("html") >= REVISIT_BYTES
    # Only payloads that repeat are looked up; few of them are broadcast, and the pages then stay where they are.
    repeated = pages.where(large).groupBy(digest.alias("repeated")).agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("rows")
    )
    repeated = cut_lineage(repeated.where("rows > 1 and first_id is not null").drop("rows"), "repeated-payloads")
    pages = pages.withColumn("digest", digest).join(repeated, F.col("digest") == F.col("repeated"), "left")
    revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))

    # An identical payload is left out, but its HTTP header still tells its length.
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("html").cast("string"), F.lit("\r\n\r\n"),
    )
    fields = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("page_id"))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20\x7f]+", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("first_id")))),
        F.when(revisit, F.lit(f"WARC-Profile: {_PROFILE}")),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string")),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("html")))
    return pages.withColumn("block", block).select(F.concat(fields, F.lit("\r\n\r\n"), F.col("block")).alias("record"))


def write_whole(records: DataFrame, path: str) -> None:
    """Write ``record`` texts to ``path`` as archives of a single gzip stream each."""
    records.write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def _next_head(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """The next record's header, as it stands and by lower-case field name; None at the end."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"a WARC record was expected, not {line[:40]!r}")
    head, fields = [line], {}
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        head.append(line)
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return b"".join([*head, b"\r\n"]), fields


def _block(stream: BinaryIO, length: int) -> Iterator[bytes]:
    while length:
        piece = stream.read(min(length, _CHUNK))
        if not piece:
            raise ValueError("the archive ends within a record")
        length -= len(piece)
        yield piece


def _member(pieces: Iterator[bytes]) -> bytes:
    """``pieces`` as one gzip member that ends in a zero byte.

    A member's last byte is the highest one of its length, which is zero below
    16 MiB; an empty member follows a longer one.
    """
    packer = zlib.compressobj(_LEVEL, zlib.DEFLATED, 31)
    packed = b"".join([*map(packer.compress, pieces), packer.flush()])
    return packed if packed.endswith(b"\0") else packed + _EMPTY_MEMBER


def _rows(rows: list[tuple[bool, int, bytes]]) -> pa.RecordBatch:
    columns = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(x, t) for x, t in zip(columns, (pa.bool_(), pa.int64(), pa.binary()))], ["sidecar", "offset", "value"]
    )


def _separate(batches: Iterator[pa.RecordBatch], date: str) -> Iterator[pa.RecordBatch]:
    """A task's archives as one: each record's member and its index entry."""
    info = f"WARC/1.1\r\nWARC-Type: warcinfo\r\nWARC-Date: {date}\r\nContent-Length: 0\r\n\r\n".encode()
    first = _member(iter([info, RECORD_END.encode()]))
    rows, offset, held = [(False, 0, first[:-1])], len(first), 0
    for batch in batches:
        for content in batch["content"]:
            with gzip.open(pa.BufferReader(content.as_buffer())) as stream:
                while found := _next_head(stream):
                    head, fields = found
                    if fields.get("warc-type") == "warcinfo":
                        for _ in _block(stream, int(fields["content-length"])):
                            pass
                        continue

                    def pieces() -> Iterator[bytes]:
                        yield head
                        yield from _block(stream, int(fields["content-length"]))
                        yield RECORD_END.encode()

                    member = _member(pieces())
                    entry = {
                        "offset": offset, "length": len(member), "type": fields.get("warc-type"),
                        "record_id": fields.get("warc-record-id"), "target": fields.get("warc-target-uri"),
                        "payload_digest": fields.get("warc-payload-digest"),
                    }
                    rows += [(False, offset, member[:-1]), (True, offset, json.dumps(entry).encode())]
                    offset += len(member)
                    held += len(member)
                    if held >= _CHUNK:
                        yield _rows(rows)
                        rows, held = [], 0
    if rows:
        yield _rows(rows)


def normalise(spark: SparkSession, source: str, path: str, date: str = NO_DATE) -> None:
    """Rewrite the gzip archives in ``source``, whatever their members, to
    ``path`` with one member a record, and an index beside them.

    Each task writes one archive to ``sidecar=false`` and its index, a file of
    the same name, to ``sidecar=true``. The zero byte that ends each member is
    written as the separator between rows. A source file is held in memory
    compressed and must stay below 2 GB; records are inflated piece by piece.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").load(source).select("content")
    rows = files.mapInArrow(partial(_separate, date=date), "sidecar boolean, offset long, value binary")
    rows.sortWithinPartitions("sidecar", "offset").select("sidecar", F.col("value").cast("string")).write.option(
        "lineSep", "\0"
    ).option("maxRecordsPerFile", 0).partitionBy("sidecar").text(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """``archive`` (file name) and the fields of ``INDEX_SCHEMA`` for each record under ``path``."""
    lines = spark.read.option("lineSep", "\0").schema("value string, sidecar boolean").text(path).where("sidecar")
    entry = F.from_json("value", INDEX_SCHEMA)
    return lines.select(F.col("_metadata.file_name").alias("archive"), entry.alias("entry")).select("archive", "entry.*")


def fetch(spark: SparkSession, path: str, entries: DataFrame) -> DataFrame:
    """``entries`` of the index with ``member``, the gzip member that holds each record."""
    files = spark.read.format("binaryFile").load(f"{path}/sidecar=false")
    files = files.select(F.col("_metadata.file_name").alias("archive"), "content")
    member = F.substring(F.col("content"), (F.col("offset") + 1).cast("int"), F.col("length").cast("int"))
    return entries.join(files, "archive").withColumn("member", member).drop("content")


def _read(batches: Iterator[pa.RecordBatch], payloads: bool) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in RECORD_SCHEMA.split(", ")]
    kinds = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], names)

    rows, held = [], 0
    for batch in batches:
        for content in batch["content"]:
            with gzip.open(pa.BufferReader(content.as_buffer())) as stream:
                while found := _next_head(stream):
                    fields = found[1]
                    size, payload, told = int(fields["content-length"]), None, fields.get("warc-payload-digest", "")
                    if fields.get("content-type", "").startswith("application/http"):
                        http = b""
                        while not http.endswith(b"\r\n\r\n") and (line := stream.readline(size - len(http))):
                            http += line
                        size -= len(http)
                        length = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
                    else:
                        length = None
                    digest, kept = hashlib.sha256(), []
                    for piece in _block(stream, size):
                        digest.update(piece)
                        if payloads:
                            kept.append(piece)
                    if fields.get("warc-type") == "revisit":
                        size, sha256 = int(length[1]) if length else None, told.removeprefix("sha256:")
                    else:
                        payload, sha256 = b"".join(kept) if payloads else None, digest.hexdigest()
                        if told.startswith("sha256:") and told != f"sha256:{sha256}":
                            raise ValueError(f"the payload of {fields.get('warc-record-id')} is damaged")
                    rows.append((
                        fields.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-target-uri"),
                        fields.get("warc-refers-to"), size, sha256, payload,
                    ))
                    held += len(payload or b"") + 300
                    if held >= 4 * _CHUNK:
                        yield table(rows)
                        rows, held = [], 0
    if rows:
        yield table(rows)


def read_records(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """The records of all gzip archives in the folder ``path``, by ``RECORD_SCHEMA``.

    Payloads are checked against their digests, and returned if asked for. A
    revisit has the length and digest of the payload that it leaves out.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(partial(_read, payloads=payloads), RECORD_SCHEMA)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all ``pages`` of a folder and tell from the archives what became of each."""
    whole, path = scratch_path(spark, "warc-whole"), scratch_path(spark, "warc")
    write_whole(page_records(spark.read.parquet(f"{folder}/pages.parquet")), whole)
    normalise(spark, whole, path)
    return read_records(spark, f"{path}/sidecar=false").where("type <> 'warcinfo'").select(
        page_id(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest",
        F.col("type").alias("record_type"), page_id(F.col("refers_to")).alias("refers_to"), "target",
    )
