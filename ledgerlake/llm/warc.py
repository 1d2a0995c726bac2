"""Write pages as WARC archives in deterministic shards, and read them back.

Records are ordered by a hash of page and payload, and each shard is an equal range
of it, so the same pages always give the same files.  A shard's file is closed once
its compressed size passes a limit.  Files are written under temporary names and
renamed when complete; a manifest lists those that count, so a task that is run
again leaves nothing half-written behind.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.batches import shared_files, shuffle_width, stored, utf8
from ledgerlake.session import work_path
from ledgerlake.sources.tables import read_table

FILE_BYTES = 256 << 20
DATE = "2024-01-01T00:00:00Z"
_NAMES = uuid.uuid5(uuid.NAMESPACE_URL, "urn:ledgerlake:page")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page: object, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(_NAMES, f'{page}:{digest}')}>"


def build_record(page: object, url: str | None, payload: bytes, digest: str, original: object = None,
                 revisit: bool = False, date: str = DATE) -> bytes:
    """One uncompressed record.  A revisit has the HTTP header only and names the page it repeats."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    target = "".join(c if 32 < ord(c) < 127 else "".join(f"%{b:02X}" for b in c.encode()) for c in url or "")
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", record_id(page, digest)),
              ("WARC-Date", date), ("WARC-Target-URI", target or "about:blank"), ("WARC-Payload-Digest", f"sha1:{digest}"),
              ("WARC-Block-Digest", f"sha1:{payload_digest(block)}"), ("Page-Id", json.dumps(page))]
    if revisit:
        fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                   ("WARC-Refers-To", record_id(original, digest)), ("Refers-To-Page-Id", json.dumps(original))]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an uncompressed stream; raises if a block is damaged."""
    while line := stream.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline()) != b"\r\n":
            name, _, value = line.decode().rstrip("\r\n").partition(": ")
            fields[name] = value
        block = stream.read(int(fields["Content-Length"]))
        if f"sha1:{payload_digest(block)}" != fields["WARC-Block-Digest"] or stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
        yield fields, block


class _Archive:
    """The files of one shard: gzip members, rolled by compressed size."""

    def __init__(self, folder: str, shard: int, file_bytes: int):
        self.system, self.folder = shared_files(folder)
        self.shard, self.file_bytes, self.out, self.closed = shard, file_bytes, None, []

    def add(self, record: bytes) -> None:
        if self.out is None:
            self.name = f"pages-{self.shard:06d}-{len(self.closed):05d}.warc.gz"
            self.temporary = f"{self.folder}/_temporary-{self.name}-{TaskContext.get().taskAttemptId()}"
            self.out, self.size, self.records = self.system.open_output_stream(self.temporary, compression=None), 0, 0
        member = gzip.compress(record, 6, mtime=0)
        self.out.write(member)
        self.size += len(member)
        self.records += 1
        if self.size >= self.file_bytes:
            self.close()

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            self.system.move(self.temporary, f"{self.folder}/{self.name}")
            self.closed.append((self.name, self.records, self.size))
            self.out = None


def _digests(pages: DataFrame, with_payload: bool) -> DataFrame:
    """Rows ``page, url, payload, digest, bytes, place``, the payload only if asked for."""
    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            payloads = utf8(batch.column(2))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(payloads if with_payload else [None] * len(payloads), pa.binary()),
                 pa.array([payload_digest(p) for p in payloads], pa.string()), pa.array(map(len, payloads), pa.int64())],
                names=["page", "url", "payload", "digest", "bytes"])

    schema = T.StructType([T.StructField("page", pages.schema[0].dataType), *T.StructType.fromDDL(
        "url string, payload binary, digest string, bytes long")])
    return pages.mapInArrow(run, schema).withColumn("place", F.xxhash64("page", "digest"))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   min_bytes: int = 0, file_bytes: int = FILE_BYTES, shards: int | None = None) -> DataFrame:
    """Write ``pages`` to ``folder`` and return the manifest: ``file``, ``records`` and ``bytes``.

    Of records with equal payloads of at least ``min_bytes`` bytes, the one with the
    largest id is the response and the others revisit it.  Null ids count as
    smallest, null payloads as empty; of repeated rows the first is the response.
    """
    pages = pages.select(F.col(id_col).alias("page"), F.col(url_col).cast("string").alias("url"), F.col(html_col).cast("string"))
    shards = shards or shuffle_width(pages.sparkSession)
    shared_files(folder)[0].create_dir(shared_files(folder)[1], recursive=True)
    keys = stored(_digests(pages, False).select("page", "digest", "bytes", "place"), "page-digests")
    originals = keys.where(F.col("bytes") >= min_bytes).groupBy("digest").agg(F.max("page").alias("original"))
    # What each record revisits travels to its shard beside the payloads, which so move only once.
    hints = keys.where(F.col("bytes") >= min_bytes).join(originals, "digest").select(
        "place", F.lit(0).alias("kind"), "page", F.lit(None).cast("string").alias("url"),
        F.lit(None).cast("binary").alias("payload"), "digest", "original").distinct()
    rows = hints.unionByName(_digests(pages, True).select(
        "place", F.lit(1).alias("kind"), "page", "url", "payload", "digest", F.lit(None).cast(originals.schema["original"].dataType)
        .alias("original")))
    shard = F.floor((F.col("place") / 2.0 ** 64 + 0.5) * shards).cast("int")

    def run(batches: Iterator[pa.RecordBatch]):
        archive, hint, done = None, {}, set()
        place = None
        for batch in batches:
            for number, at, kind, page, url, payload, digest, original in zip(*(c.to_pylist() for c in batch.columns)):
                if archive is None or archive.shard != number:
                    if archive:
                        archive.close()
                        yield from listed(archive)
                    archive = _Archive(folder, number, file_bytes)
                if at != place:
                    place, hint, done = at, {}, set()
                if kind == 0:
                    hint[page, digest] = original
                    continue
                revisit = (page, digest) in hint and (hint[page, digest] != page or (page, digest) in done)
                done.add((page, digest))
                archive.add(build_record(page, url, payload, digest, hint.get((page, digest)), revisit))
        if archive:
            archive.close()
            yield from listed(archive)

    def listed(archive: _Archive):
        if archive.closed:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*archive.closed)], names=["file", "records", "bytes"])

    ordered = (rows.withColumn("shard", F.least(shard, F.lit(shards - 1))).repartitionById(shards, F.col("shard"))
               .sortWithinPartitions("shard", "place", "kind", "url")
               .select("shard", "place", "kind", "page", "url", "payload", "digest", "original"))
    return stored(ordered.mapInArrow(run, "file string, records long, bytes long"), "warc-manifest")


def read_archives(manifest: DataFrame, folder: str, id_type: str = "long") -> DataFrame:
    """One row per record of the listed archives: ids, payload size and digest, type and reference.

    Sizes and digests are taken anew from the stored payloads; a revisit has those of its header.
    """
    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for name in batch.column(0).to_pylist():
                system, path = shared_files(folder)
                rows = []
                with system.open_input_stream(f"{path}/{name}", compression=None) as raw, \
                        gzip.GzipFile(fileobj=io.BufferedReader(raw)) as stream:
                    for fields, block in read_records(stream):
                        header, _, payload = block.partition(b"\r\n\r\n")
                        revisit = fields["WARC-Type"] == "revisit"
                        size = int(header.rpartition(b"Content-Length: ")[2]) if revisit else len(payload)
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else payload_digest(payload)
                        rows.append((json.loads(fields["Page-Id"]), size, digest, fields["WARC-Type"],
                                     json.loads(fields["Refers-To-Page-Id"]) if revisit else None))
                        if len(rows) == 10_000:
                            yield batch_of(rows)
                            rows = []
                yield batch_of(rows)

    kinds = [pa.int64() if id_type == "long" else pa.string(), pa.int64(), pa.string(), pa.string()]
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows) if rows else [[]] * 5, [*kinds, kinds[0]])],
                                          names=names)

    width = shuffle_width(manifest.sparkSession)
    return (manifest.repartitionById(width, F.pmod(F.xxhash64("file"), F.lit(width)).cast("int")).select("file").mapInArrow(
        run, f"page_id {id_type}, payload_bytes long, payload_digest string, record_type string, refers_to {id_type}"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as archives in the shared working folder and return what they hold."""
    target = work_path(spark, "warc")
    pages = read_table(spark, folder, "pages").withColumn("page_id", F.col("page_id").cast("long"))
    return read_archives(write_archives(pages, target), target)
