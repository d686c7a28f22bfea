"""Write pages to WARC archives and read them back.

Records are ordered by payload digest, then descending page key, so the records of equal
payloads follow the one they refer to. Sampled splitters divide that order into ranges of
near equal size; one task writes a range, a new file each time the compressed size passes a
limit. Headers, record ids and digests are made anew from the row, never from a clock or a
task number, so every rerun writes the same bytes.

A file is written under a temporary name and then renamed, and counts only once the
manifest, a table in the same folder, lists it. Lost tasks leave temporary files at most.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from historymart.llm.sharding import range_number, sampled_splitters

END = b"\r\n\r\n"


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def record(page: int | None, url: str | None, payload: bytes, digest: str, date: str,
           refers_to: int | None, repeat: int) -> bytes:
    """One record: a response, or a revisit of the response of page ``refers_to``."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http.encode() + END + (b"" if revisit else payload)
    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{page} {url} {digest} {repeat}")
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:uuid:{name}>",
        "WARC-Date": date, "WARC-Target-URI": None if url is None else quote(url, safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{base32(hashlib.sha1(block).digest())}",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Page-Key": page, "Refers-To-Page-Key": refers_to,
        "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items() if v is not None)]
    return "\r\n".join(lines).encode() + END + block + END


class ArchiveWriter:
    """Writes the files of one range, each renamed once it is complete."""

    def __init__(self, folder: str, stem: str, limit: int):
        self.store, self.folder = fs.FileSystem.from_uri(folder)
        self.store.create_dir(self.folder, recursive=True)
        self.stem, self.limit, self.out, self.done = stem, limit, None, []

    def add(self, data: bytes) -> None:
        if self.out is None:
            self.name = f"{self.stem}-{len(self.done):05d}.warc.gz"
            self.temporary = f"{self.folder}/.{self.name}.{uuid.uuid4().hex}"
            self.out, self.bytes, self.records = self.store.open_output_stream(self.temporary), 0, 0
        packed = gzip.compress(data, 6, mtime=0)
        self.out.write(packed)
        self.bytes += len(packed)
        self.records += 1
        if self.bytes >= self.limit:
            self.close()

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            self.store.move(self.temporary, f"{self.folder}/{self.name}")
            self.done.append((self.name, self.records, self.bytes))
            self.out = None


def write_archives(pages: DataFrame, folder: str, *, key: str = "page_id", url: str = "url",
                   payload: Column | None = None, date: str = "2024-01-01T00:00:00Z",
                   least_revisit: int = 0, range_bytes: int = 32 << 20, file_bytes: int = 64 << 20) -> None:
    """Write one record for every row to a new ``folder``, then its manifest.

    Of rows with equal payloads of at least ``least_revisit`` bytes the one with the largest
    key is the response and the others revisit it; a null key counts as the smallest. The
    payload is the ``html`` column unless given, null being empty.
    """
    spark = pages.sparkSession
    content = F.coalesce(payload if payload is not None else F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(F.col(key).cast("long").alias("page"), F.col(url).cast("string").alias("url"),
                        content.alias("payload"))
    digest = F.sha1("payload")
    thin = rows.select(F.conv(F.substring(digest, 1, 13), 16, 10).cast("long").alias("key"),
                       F.coalesce(-F.col("page"), F.lit(1 << 62)).alias("id"), digest.alias("digest"),
                       (F.length("payload") + 500).cast("long").alias("size"), "page").checkpoint()
    total = thin.agg(F.sum("size")).first()[0] or 0
    bounds = sampled_splitters(thin, max(1, -(-total // range_bytes)), total)
    # Digests that fill several ranges; there are fewer of them than ranges.
    wide = [int(k) for k in np.unique(bounds.real[np.isfinite(bounds.imag)])]
    responses = {r.digest: r.page for r in thin.where(F.col("key").isin(wide))
                 .groupBy("digest").agg(F.max("page").alias("page")).collect()} if wide else {}
    number = range_number(bounds)
    ranges = (rows.withColumn("digest", digest)
              .withColumn("order", F.coalesce(-F.col("page"), F.lit(1 << 62)))
              .withColumn("range", number(F.conv(F.substring("digest", 1, 13), 16, 10).cast("long"), "order"))
              .repartitionById(len(bounds) + 1, "range").sortWithinPartitions("range", "digest", "order", "url"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = range_ = last = None
        done = []
        for batch in batches:
            for page, url, payload, digest, number in zip(*(batch.column(c) for c in (
                    "page", "url", "payload", "digest", "range"))):
                page, payload, digest, number = page.as_py(), payload.as_py(), digest.as_py(), number.as_py()
                if number != range_:
                    if writer:
                        writer.close()
                        done += writer.done
                    writer, range_, last = ArchiveWriter(folder, f"pages-{number:06d}", file_bytes), number, None
                if digest != last:
                    last, repeat = digest, 0
                    response = responses.get(digest, page)
                    answered = response != page
                revisit = len(payload) >= least_revisit and answered
                answered, repeat = True, repeat + 1
                writer.add(record(page, url.as_py(), payload, base32(bytes.fromhex(digest)), date,
                                  response if revisit else None, repeat))
        if writer:
            writer.close()
            done += writer.done
        yield pa.RecordBatch.from_pydict({k: pa.array([d[i] for d in done], t) for i, (k, t) in enumerate(
            (("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())))})

    files = ranges.mapInArrow(write, "file string, records long, bytes long")
    files.write.parquet(f"{folder}/manifest")


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of an uncompressed stream."""
    while line := stream.readline():
        if line.strip():
            fields = {}
            while (line := stream.readline()).strip():
                name, _, value = line.decode().partition(":")
                fields[name.lower()] = value.strip()
            yield fields, stream.read(int(fields["content-length"]))


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of all files in the manifest: page, url, record type, payload size and
    digest, the page referred to, and the payload itself (null for revisits). A payload that
    does not have its digest is an error."""
    files = spark.read.parquet(f"{folder}/manifest").select("file")
    columns = [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
               ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()),
               ("payload", pa.binary())]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = fs.FileSystem.from_uri(folder)
        for name in (n for b in batches for n in b.column("file").to_pylist()):
            with store.open_input_stream(f"{top}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                rows, size = [], 0
                for fields, block in read_records(stream):
                    head, _, payload = block.partition(END)
                    digest = fields["warc-payload-digest"].removeprefix("sha1:")
                    revisit = fields["warc-type"] == "revisit"
                    if not revisit and base32(hashlib.sha1(payload).digest()) != digest:
                        raise ValueError(f"{name}: payload of {fields['warc-record-id']} is damaged")
                    page, refers = (fields.get(k) for k in ("page-key", "refers-to-page-key"))
                    rows.append((page and int(page), fields.get("warc-target-uri"), fields["warc-type"],
                                 int(head.rpartition(b":")[2]), digest, refers and int(refers),
                                 payload if payloads and not revisit else None))
                    size += len(payload) * payloads + 200
                    if size > 4 << 20:
                        yield batch_of(rows)
                        rows, size = [], 0
                yield batch_of(rows)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({k: pa.array([r[i] for r in rows], t) for i, (k, t) in enumerate(columns)})

    return files.repartition(max(1, files.count())).mapInArrow(
        read, "page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
              "refers_to long, payload binary")
