"""Writing pages as WARC archives, and reading them back.

Pages are sorted by id and dealt to shards of about equal bytes.  The bounds
follow from byte counts over a fixed number of id ranges, so a rerun writes the
same files.  Each task writes its shards record by record, starts a new file
once the compressed size is reached, and gives a file its final name when it is
complete.  The manifest, written last, lists the files that count; a lost
attempt leaves only a temporary file that no reader looks at.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridform.llm.tables import attachable, stored

RANGES = 4096
SHARD_BYTES = 16 << 20
FILE_BYTES = 64 << 20
LEAST_REVISIT = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "shard int, file string, records long, bytes long"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, intact boolean, file string")


def with_revisits(pages: DataFrame) -> tuple[DataFrame, int]:
    """``pages`` with payload, digest, shard and ``refers_to``, and the number of
    shards.  Of equal payloads of 100 bytes or more, the page with the smallest
    id is kept in full and the others refer to it."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    digests = stored(pages.select("page_id", "digest", F.octet_length("payload").alias("size")), "warc-digests")
    equal = digests.filter(F.col("size") >= LEAST_REVISIT).groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).filter("refers_to < last").drop("last")
    equal = attachable(stored(equal, "warc-equal-payloads"))

    low, high, total = digests.agg(F.min("page_id"), F.max("page_id"), F.sum("size")).first()
    low, width = low or 0, ((high or 0) - (low or 0) + 1) / RANGES
    at = F.coalesce(F.floor((F.col("page_id") - low) / width), F.lit(0)).cast("int")
    sizes = dict(digests.groupBy(at.alias("range")).agg(F.sum("size") + F.count("*")).collect())
    before = accumulate((sizes.get(i, 0) for i in range(RANGES)), initial=0)
    shard_of = [done // SHARD_BYTES for done, _ in zip(before, range(RANGES))]
    shards = F.split(F.lit(",".join(map(str, shard_of))), ",").cast("array<int>")
    refers_to = F.when(F.col("refers_to") != F.col("page_id"), F.col("refers_to"))
    return (pages.join(equal, "digest", "left").withColumn("refers_to", refers_to)
            .withColumn("shard", F.get(shards, at)), shard_of[-1] + 1)


def record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record, its lengths and digests taken from the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    uri = "".join(c if c.isprintable() and c != " " else "%%%02X" % ord(c) for c in url or f"urn:page:{page_id}")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": "sha256:" + hashlib.sha256(payload).hexdigest(),
        "WARC-Block-Digest": "sha256:" + hashlib.sha256(block).hexdigest(),
        "Page-ID": "" if page_id is None else page_id,
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": record_id(refers_to), "Refers-To-Page-ID": refers_to}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


class _File:
    """An archive under a temporary name until it is complete."""

    def __init__(self, folder: str, name: str):
        self.fs, root = fs.FileSystem.from_uri(folder)
        self.fs.create_dir(root, recursive=True)
        self.name, self.final, self.temporary = name, f"{root}/{name}", f"{root}/.{name}.{uuid.uuid4().hex}"
        self.stream, self.size, self.records = self.fs.open_output_stream(self.temporary, compression=None), 0, 0

    def add(self, content: bytes) -> None:
        member = gzip.compress(content, 6, mtime=0)
        self.stream.write(member)
        self.size, self.records = self.size + len(member), self.records + 1

    def close(self) -> None:
        self.stream.close()
        self.fs.move(self.temporary, self.final)


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z",
                   file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write ``pages`` (page_id, url, html) under ``folder``, a new shared folder,
    and return the manifest, one row per file.

    A null html is an empty payload; a null url becomes a name made of the page
    id.  Every row gets a record, repeated rows too.  No rows: no files.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = number = file = None

        def finished() -> pa.RecordBatch:
            file.close()
            return pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([file.name]), pa.array([file.records]), pa.array([file.size])],
                ["shard", "file", "records", "bytes"])

        for batch in batches:
            for row in zip(*batch.columns):
                at, page_id, url, payload, refers_to = (value.as_py() for value in row)
                if file and (at != shard or file.size >= file_bytes):
                    yield finished()
                    file = None
                if file is None:
                    number = number + 1 if at == shard else 0
                    shard, file = at, _File(folder, f"pages-{at:06d}-{number:04d}.warc.gz")
                file.add(record(page_id, url, payload, refers_to, date))
        if file:
            yield finished()

    rows, shards = with_revisits(pages)
    rows = rows.repartition(shards, "shard").sortWithinPartitions("shard", "page_id", "digest", "url")
    manifest = rows.select("shard", "page_id", "url", "payload", "refers_to").mapInArrow(write, MANIFEST)
    manifest.write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def _fields(stream) -> dict[str, str]:
    """Header fields up to the blank line."""
    lines = iter(lambda: stream.readline().decode().rstrip("\r\n"), "")
    return dict(line.split(": ", 1) for line in lines if ": " in line)


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """One row per record of the files in ``manifest``, in the columns of
    ``RECORDS``.  ``intact`` says whether the stored payload has its digest."""
    names = [field.split()[0] for field in RECORDS.split(", ")]

    def records(name: str) -> Iterator[tuple]:
        store, root = fs.FileSystem.from_uri(folder)
        with store.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
            while stream.readline():
                head = _fields(stream)
                end = stream.tell() + int(head["Content-Length"])
                size = int(_fields(stream)["Content-Length"])
                payload, digest = stream.read(end - stream.tell()), head["WARC-Payload-Digest"].removeprefix("sha256:")
                stream.read(4)
                refers_to = head.get("Refers-To-Page-ID")
                full = refers_to is None
                yield (int(head["Page-ID"]) if head["Page-ID"] else None, head["WARC-Target-URI"], head["WARC-Type"],
                       None if full else int(refers_to), size, digest,
                       not full or hashlib.sha256(payload).hexdigest() == digest, name)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.string()]
        for batch in batches:
            for name in batch.column(0).to_pylist():
                if rows := list(records(name)):
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    files = manifest.count()
    return manifest.select("file").repartition(max(1, files), "file").mapInArrow(read, RECORDS)
