"""Web archives: write pages as WARC records, give every record its own gzip member, read them back."""

from __future__ import annotations

import base64
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK = 1 << 20
BREAK = "\r\n"
INDEX_SCHEMA = "offset long, length long, record_type string, record_id string"
RECORD_SCHEMA = "archive string, record_type string, record_id string, refers_to string, target_uri string, payload_digest string, payload_bytes long, payload binary"


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a binary column in upper-case base32, as WARC headers carry it.

    40 bits at a time: ten hexadecimal digits are eight base32 digits.
    """
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_monolithic(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z", min_revisit_bytes: int = 0) -> None:
    """Write one WARC record per page to whole-file gzip archives in folder ``path``.

    ``pages`` has ``page_id``, ``url`` and ``html``. Of the pages with equal
    html of at least ``min_revisit_bytes`` bytes, the one with the largest id
    becomes a ``response`` record and the others ``revisit`` records, which
    carry the digest and HTTP header of the payload but not the payload. Null
    html is an empty payload, a null url is left out of the header, and a
    null id loses to any other. Rows repeated with the largest id are all
    responses.

    Spark's text writer makes the files, with its usual commit of finished
    tasks, so a lost executor leaves no half-written archive.
    """
    body = F.coalesce("html", F.lit(""))
    known = pages.select("page_id", "url", body.alias("_body")).withColumns({"_digest": payload_digest(F.encode("_body", "UTF-8")), "_bytes": F.octet_length("_body")})
    latest = known.where(F.col("_bytes") >= min_revisit_bytes).groupBy("_digest").agg(F.max("page_id").alias("_latest"))
    known = known.join(latest, "_digest", "left")
    revisit = (F.col("_bytes") >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("_latest"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "), F.col("_bytes"), F.lit(BREAK * 2))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("_body")))
    record_id = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))

    def header(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(BREAK)), F.lit(""))

    record = F.concat(
        F.lit(f"WARC/1.1{BREAK}"),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", record_id(F.col("page_id"))),
        header("WARC-Date", F.lit(date)),
        header("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("_digest"))),
        header("WARC-Refers-To", F.when(revisit, record_id(F.col("_latest")))),
        header("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", F.octet_length(block).cast("string")),
        F.lit(BREAK),
        block,
    )
    known.select(record).write.option("lineSep", BREAK * 2).option("compression", "gzip").text(path)


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and plain path of a URI as Spark prints it."""
    if path.startswith("file:"):
        path = "file:///" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


def _inflated(source: io.IOBase) -> Iterator[bytes]:
    """The content of a gzip stream, however many members it has, in pieces."""
    inflater = zlib.decompressobj(31)
    while chunk := source.read(CHUNK):
        while chunk:
            yield inflater.decompress(chunk, CHUNK)
            chunk = inflater.unconsumed_tail or inflater.unused_data
            if inflater.eof:
                inflater = zlib.decompressobj(31)
    yield inflater.flush()


def _headers(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split(BREAK)[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and full bytes of every WARC record of a stream."""
    buffer = bytearray()
    more = True
    while True:
        while (end := buffer.find(b"\r\n\r\n")) < 0 and more:
            piece = next(pieces, None)
            more = piece is not None
            buffer += piece or b""
        if end < 0:
            if buffer.strip():
                raise ValueError("the archive ends inside a record")
            return
        fields = _headers(bytes(buffer[:end]))
        size = end + 4 + int(fields["content-length"]) + 4
        while len(buffer) < size:
            piece = next(pieces, None)
            if piece is None:
                raise ValueError("the archive ends inside a record")
            buffer += piece
        yield fields, bytes(buffer[:size])
        del buffer[:size]


def normalise(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite every archive in ``source`` so that each record is its own gzip member.

    Each archive is inflated once, as a stream; memory holds one record. For
    ``x.gz`` the new folder gets ``x.warc.gz`` and the sidecar ``x.warc.idx``,
    one JSON line per record with the offset and length of its member. Files
    are written under a name of the attempt and then moved into place, so a
    repeated task replaces its own files with equal ones. Returns the index.
    """
    filesystem, folder = _opened(target)
    filesystem.create_dir(folder, recursive=True)

    def rewrite(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path in frame["path"]:
                (reading, old), (writing, into) = _opened(path), _opened(target)
                new = f"{into}/{old.rsplit('/', 1)[-1].split('.')[0]}.warc"
                attempt = f"{new}.{uuid.uuid4().hex}"
                offset = 0
                with reading.open_input_stream(old, compression=None) as stream, writing.open_output_stream(f"{attempt}.gz", compression=None) as out, writing.open_output_stream(f"{attempt}.idx", compression=None) as index:
                    for fields, record in records(_inflated(stream)):
                        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                        member = packer.compress(record) + packer.flush()
                        out.write(member)
                        entry = {"offset": offset, "length": len(member), "record_type": fields["warc-type"], "record_id": fields["warc-record-id"]}
                        index.write(json.dumps(entry).encode() + b"\n")
                        offset += len(member)
                writing.move(f"{attempt}.gz", f"{new}.gz")
                writing.move(f"{attempt}.idx", f"{new}.idx")
                yield pd.DataFrame({"archive": [f"{target}/{new.rsplit('/', 1)[-1]}.gz"]})

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    archives.mapInPandas(rewrite, "archive string").write.format("noop").mode("overwrite").save()
    return read_index(spark, target)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The sidecar indexes of a folder of normalised archives, one row per record."""
    lines = spark.read.schema(INDEX_SCHEMA).option("pathGlobFilter", "*.idx").json(folder)
    return lines.withColumn("archive", F.regexp_replace(F.input_file_name(), r"\.idx$", ".gz"))


def read_records(index: DataFrame) -> DataFrame:
    """Read the records an index lists, each from its own gzip member.

    ``payload`` is null for revisits; their digest and size are those of the
    page they revisit. The digest of a response is computed from what was
    read and must equal the header's.
    """

    names = [column.split()[0] for column in RECORD_SCHEMA.split(", ")]

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for archive, entries in frame.groupby("archive"):
                filesystem, path = _opened(archive)
                rows, held = [], 0
                with filesystem.open_input_file(path) as file:
                    for offset, length in zip(entries["offset"], entries["length"]):
                        file.seek(offset)
                        fields, record = next(records(iter([zlib.decompress(file.read(length), 31)])))
                        http, _, payload = record.partition(b"\r\n\r\n")[2][:-4].partition(b"\r\n\r\n")
                        digest = fields["warc-payload-digest"].removeprefix("sha1:")
                        revisit = fields["warc-type"] == "revisit"
                        if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                            raise ValueError(f"{archive}: the record at {offset} doesn't match its digest")
                        size = int(_headers(http)["content-length"]) if revisit else len(payload)
                        rows.append((archive, fields["warc-type"], fields["warc-record-id"], fields.get("warc-refers-to"), fields.get("warc-target-uri"), digest, size, None if revisit else payload))
                        held += len(payload)
                        if held > 16 * CHUNK:
                            yield pd.DataFrame(rows, columns=names)
                            rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=names)

    stretch = F.floor(F.col("offset") / (16 * CHUNK))
    spread = index.select("archive", "offset", "length").repartition("archive", stretch).sortWithinPartitions("archive", "offset")
    return spread.mapInPandas(read, RECORD_SCHEMA)
