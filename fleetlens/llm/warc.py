"""Web archives in WARC format: a deterministic sharded writer and a reader.

Records are sorted by payload digest and id, so equal payloads follow one another: the first is a
response, the others revisit it. Shards are ranges of that order with equal numbers of records, and a
shard's files roll at a compressed size, so reruns write the same bytes. Headers and digests are made anew.
Files get a temporary name until they are complete. What belongs to the archive is in a manifest that
is written last, so leftovers of lost tasks are never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.numbering import numbered
from fleetlens.session import work_dir

FILE_BYTES = 64 << 20
#: Payload bytes that make a shard, which is one task; raise it for archives of many terabytes to have fewer tasks.
SHARD_BYTES = 32 << 20
DATE = "2024-01-31T00:00:00Z"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

MANIFEST = "file string, records bigint, bytes bigint"
RECORD = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _name(page_id: int | None) -> str:
    return f"<urn:x-page:{'' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: bool, refers_to: int | None,
           date: str = DATE) -> bytes:
    """One record; a revisit holds the HTTP headers of its payload only."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if first:
        block += payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if first else 'revisit'}", f"WARC-Record-ID: {_name(page_id)}",
            f"WARC-Date: {date}"]
    if url:  # white space, control characters and everything beyond ASCII in percent form
        head.append("WARC-Target-URI: " + quote(url, safe="".join(map(chr, range(33, 127)))))
    if not first:
        head += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: {_name(refers_to)}"]
    head += [f"WARC-Payload-Digest: sha1:{digest}", f"WARC-Block-Digest: sha1:{base32_sha1(block)}",
             "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class _Files:
    """Writes gzip members to files that roll at a size and take their names when complete."""

    def __init__(self, folder: str, most: int):
        self.fs, self.root = FileSystem.from_uri(folder)
        self.most, self.out, self.done = most, None, []

    def add(self, shard: int, data: bytes) -> None:
        if self.out and (shard != self.shard or self.size + len(data) > self.most):
            self.close()
        if not self.out:
            self.number = self.number + 1 if self.done and self.shard == shard else 0
            self.shard, self.size, self.records = shard, 0, 0
            self.temporary = f"{self.root}/.{uuid.uuid4().hex}.tmp"
            self.out = self.fs.open_output_stream(self.temporary, compression=None)
        self.out.write(data)
        self.size += len(data)
        self.records += 1

    def close(self) -> None:
        if self.out:
            self.out.close()
            name = f"{self.shard:05d}-{self.number:05d}.warc.gz"
            self.fs.move(self.temporary, f"{self.root}/{name}")
            self.done.append((name, self.records, self.size))
            self.out = None


def write_archive(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, shard_bytes: int = SHARD_BYTES,
                  id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Writes ``pages`` to the new folder ``folder`` and returns the manifest (file, records, bytes).

    Every ``shard_bytes`` of payload make a shard, and its files roll at ``file_bytes``.
    A null payload is empty; a null URL is left out. Of rows that repeat id and payload, the later revisit the first.
    Rows without an id come last among equal payloads. Other columns are ignored. Without rows there are no files.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    number = F.col(id_col).cast("long")
    # Hexadecimal digits in the order of the ids, negative ones first; "g" follows all digits.
    place = F.coalesce(F.lpad(F.hex(number.bitwiseXOR(F.lit(-(1 << 63)))), 16, "0"), F.lit("g"))
    rows = pages.select(F.concat(F.sha1(payload), place).alias("key"), number.alias("id"),
                        F.col(url_col).alias("url"), payload.alias("payload"))

    lined = numbered(rows.select("key", "id", F.octet_length("payload").alias("size")), [F.col("key")], "line")
    total, size = lined.agg(F.count("*"), F.sum("size")).first()
    shards = max(1, min(total, (size or 0) // shard_bytes))
    step = -(-total // shards) or 1
    starts = lined.where(F.col("line") % step == 0).select("key")
    bounds = sorted(r["key"] for r in starts.collect())
    digest = F.substring("key", 1, 40)
    firsts = (lined.join(F.broadcast(starts.select(digest.alias("digest")).distinct()), digest == F.col("digest"))
              .groupBy("digest").agg(F.min_by("id", "key").alias("id"), F.min("key").alias("key")).collect())
    # Payloads whose first record lies in an earlier shard.
    earlier = {r["digest"]: (r["key"], r["id"]) for r in firsts}
    edges = np.array(bounds or [""], dtype="S57")

    def shard_of(keys: pa.Array) -> pa.Array:
        found = np.searchsorted(edges, np.array(keys.to_pylist(), dtype="S57"), side="right") - 1
        return pa.array(np.maximum(found, 0).astype(np.int32))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, last, shard, first_id = _Files(folder, file_bytes), None, None, None
        for batch in batches:
            for key, page_id, url, body, own in zip(*(c.to_pylist() for c in batch.columns)):
                digest = key[:40]
                if own != shard or digest != last:
                    begun = earlier.get(digest)
                    first = own == shard or begun is None or begun[0] >= bounds[own]
                    first_id = page_id if first else begun[1]
                else:
                    first = False
                last, shard = digest, own
                data = record(page_id, url, body, base64.b32encode(bytes.fromhex(digest)).decode(), first, first_id)
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                files.add(own, packer.compress(data) + packer.flush())
        files.close()
        if files.done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*files.done)], names=["file", "records", "bytes"])

    fs, root = FileSystem.from_uri(folder)
    fs.create_dir(root)
    (rows.withColumn("shard", F.arrow_udf(shard_of, "int")("key")).repartitionById(len(bounds) or 1, F.col("shard"))
     .sortWithinPartitions("shard", "key").mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest"))
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def _headers(stream) -> dict[str, str]:
    out = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(":")
        out[name.lower()] = value.strip()
    return out


def records_of(stream) -> Iterator[tuple]:
    """The fields of :data:`RECORD` for each record in an unpacked archive file.

    Raises ValueError where a payload does not match its digest.
    """
    def number(name: str) -> int | None:
        digits = re.fullmatch(r"<urn:x-page:(-?\d*)>", name)[1]
        return int(digits) if digits else None

    while stream.peek(1):
        head = _headers(stream)
        block = stream.read(int(head["content-length"]))
        stream.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(re.search(rb"(?im)^content-length: *(\d+)", http)[1])
        digest = head["warc-payload-digest"].removeprefix("sha1:")
        first = head["warc-type"] == "response"
        if first and (len(payload), base32_sha1(payload)) != (size, digest):
            raise ValueError(f"damaged payload in {head['warc-record-id']}")
        yield (number(head["warc-record-id"]), size, digest, head["warc-type"],
               None if first else number(head["warc-refers-to"]))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The records of the files in the archive's manifest, with the columns of :data:`RECORD`."""
    files = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").select("file")
    names = [f.name for f in spark.createDataFrame([], RECORD).schema]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(folder)
        for batch in batches:
            for file in batch.column(0).to_pylist():
                with fs.open_input_stream(f"{root}/{file}", compression=None) as raw, gzip.open(raw) as stream:
                    part = []
                    for row in records_of(stream):
                        part.append(row)
                        if len(part) == 10_000:
                            yield _batch(part, names)
                            part = []
                    if part:
                        yield _batch(part, names)

    return files.repartition(files.count() or 1, "file").mapInArrow(read, RECORD)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names=names)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all crawled pages to a new archive and returns what its files hold."""
    archive = work_dir(spark, f"archive-{uuid.uuid4().hex}")
    write_archive(spark.read.parquet(f"{folder}/pages.parquet"), archive)
    return read_archive(spark, archive)
