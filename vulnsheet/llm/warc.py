"""Web archives in WARC format, compressed record by record with a shared Zstandard dictionary."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SKIPPABLE = 0x184D2A5D
READ = 1 << 16
FILES = "path string, records long, bytes long"
RECORDS = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def file_system(uri: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def header(value: str) -> str:
    """A header value on one line: control characters and spaces percent-encoded."""
    return re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", value)


def record(page_id: int | None, url: str | None, payload: bytes, response: int | None, date: str) -> bytes:
    """One WARC record. A page whose payload another page's response holds becomes a revisit: its
    HTTP headers without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if response is not None else http + payload
    fields = {
        "WARC-Type": "response" if response is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": header(url or "about:blank"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
    }
    if response is not None:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<urn:page:{response}>"}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(body))}
    return "WARC/1.1\r\n".encode() + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + body + b"\r\n\r\n"


def train_dictionary(records: list[bytes], size: int) -> bytes:
    """A Zstandard dictionary from records, empty when there are too few to learn from."""
    try:
        return zstandard.train_dictionary(size, records, d=8, k=256).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_archives(
    pages: DataFrame, folder: str, min_bytes: int = 0, date: str = "2024-01-01T00:00:00Z",
    sample_bytes: int = 1 << 20, dictionary_bytes: int = 1 << 15, file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` of every page as WARC files below ``folder``.

    Of pages with equal payloads of at least ``min_bytes``, the one with the largest ``page_id`` is a
    response and the others revisit it; shorter payloads are all responses. Null html is an empty
    payload; pages without an id are responses unless a page with an id has their payload.

    Each task learns a dictionary from its first ``sample_bytes`` of records and puts it in a leading
    skippable frame; every record is a frame of its own, so readers can start at any of them. A new
    file starts after ``file_bytes``. ``folder`` is a URI that all executors reach. Attempts write
    under names of their own, and only files named in the returned table (path, records, bytes),
    which Spark commits, belong to the archive: a lost executor leaves no half file in it.
    """
    rows = pages.select("page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.when(F.length("payload") >= min_bytes, F.sha2("payload", 256)))
    firsts = rows.where("digest is not null").groupBy("digest").agg(F.max("page_id").alias("response"))
    rows = rows.join(firsts, "digest", "left").select("page_id", "url", "payload", F.when(~F.col("response").eqNullSafe(F.col("page_id")), F.col("response")).alias("response"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = (record(*(c.as_py() for c in row), date) for b in batches for row in zip(*b.columns, strict=True))
        files, path = file_system(folder)
        files.create_dir(path, recursive=True)
        while first := take(made, sample_bytes):
            name = f"{uuid.uuid4().hex}.warc.zst"
            with files.open_output_stream(f"{path}/{name}", compression=None) as out:
                dictionary = train_dictionary(first, dictionary_bytes)
                if dictionary:
                    out.write(SKIPPABLE.to_bytes(4, "little") + len(dictionary).to_bytes(4, "little") + dictionary)
                packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
                n, size = len(first), 0
                for item in first:
                    size += out.write(packer.compress(item))
                while size < file_bytes and (item := next(made, None)):
                    size += out.write(packer.compress(item))
                    n += 1
                size = out.tell()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [n], "bytes": [size]})

    listing = f"{folder}/files"
    rows.mapInArrow(write, FILES).write.parquet(listing)
    return pages.sparkSession.read.parquet(listing)


def take(items: Iterator[bytes], size: int) -> list[bytes]:
    """The next items, until they have ``size`` bytes."""
    out: list[bytes] = []
    while size > 0 and (item := next(items, None)):
        out.append(item)
        size -= len(item)
    return out


def frames(source: pa.NativeFile) -> Iterator[bytes]:
    """The uncompressed frames of an archive, with the dictionary of its leading skippable frame."""
    rest = source.read(READ)
    dictionary = None
    if rest[:4] == SKIPPABLE.to_bytes(4, "little"):
        size = 8 + int.from_bytes(rest[4:8], "little")
        while len(rest) < size:
            rest += source.read(READ)
        dictionary, rest = zstandard.ZstdCompressionDict(rest[8:size]), rest[size:]
    unpacker = zstandard.ZstdDecompressor(dict_data=dictionary)
    while rest := rest or source.read(READ):
        frame = unpacker.decompressobj()
        parts = [frame.decompress(rest)]
        while not frame.eof:
            rest = source.read(READ)
            if not rest:
                raise ValueError("the archive ends inside a record")
            parts.append(frame.decompress(rest))
        rest = frame.unused_data
        yield b"".join(parts)


def parse(raw: bytes) -> dict:
    """Fields of RECORDS from one record; fails when a payload doesn't match its digest."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest, response = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "response"
    if response and payload_digest(payload) != digest:
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
    return {
        "record_id": fields["WARC-Record-ID"], "record_type": fields["WARC-Type"], "target_uri": fields["WARC-Target-URI"],
        "refers_to": fields.get("WARC-Refers-To"), "payload_digest": digest,
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload": payload if response else None,
    }


def read_archives(spark: SparkSession, files: DataFrame) -> DataFrame:
    """All records of the listed archive files, with the columns of RECORDS. Revisits have the size
    and digest of the full payload, but no payload."""
    schema = pa.schema([(c, pa.int64() if c == "payload_bytes" else pa.binary() if c == "payload" else pa.string()) for c in re.findall(r"(\w+) \w+(?:,|$)", RECORDS)])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p.as_py() for b in batches for p in b["path"]):
            system, place = file_system(path)
            with system.open_input_stream(place, compression=None) as source:
                found, size = [], 0
                for raw in frames(source):
                    found.append(parse(raw))
                    size += len(raw)
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(found, schema)
                        found, size = [], 0
                if found:
                    yield pa.RecordBatch.from_pylist(found, schema)

    n = max(1, files.count())
    return files.select("path").repartition(min(n, 10_000), "path").mapInArrow(read, RECORDS)
