"""Write pages as WARC archives and make each record readable on its own.

A crawl is first stored as whole-file gzip streams, in which a record can only
be reached by inflating all before it.  :func:`normalise` inflates such a
stream once, writes every record as a gzip member of its own, and notes where
each starts in an index file beside the archive.  A page whose payload another
page holds too becomes a revisit record there, without the payload.

Files go to the folder that all executors share.  Each attempt of a task
writes files of its own name, and only those of the attempt that succeeded are
used, so a lost executor costs no more than its tasks.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from base64 import b16encode, b32decode, b32encode

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.functions.shipping import ship_by_value
from obsflow.llm.shared import pinned, shared_folder

ARCHIVE_RECORDS = 10_000
ARCHIVE_BYTES = 256 << 20
LEAST_REVISIT = 1000    # smaller payloads are stored again
CHUNK = 1 << 20
RECORD = ("WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:page:{page}>\r\nWARC-Target-URI: {url}\r\n"
          "WARC-Date: 2024-01-01T00:00:00Z\r\nWARC-Payload-Digest: sha1:{digest}\r\n{more}"
          "Content-Type: application/http;msgtype=response\r\nContent-Length: {length}\r\n\r\n")
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n"


def _files(folder: str):
    return pa.fs.FileSystem.from_uri(folder if ":" in folder else f"file://{folder}")


def read_headers(stream) -> dict[str, str] | None:
    """The next record's or response's header fields, or nothing at the end."""
    line = stream.readline()
    while line == b"\r\n":
        line = stream.readline()
    if not line:
        return None
    fields = {"": line.decode().strip()}
    while (line := stream.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields


def write_stream(batches, folder: str):
    """Write pages (page_id, url, html) as records of whole-file gzip streams."""
    files, path = _files(folder)
    out = None
    for batch in batches:
        rows = {"archive": [], "record": [], "page_id": [], "payload_bytes": [], "payload_digest": []}
        for page, url, html in zip(*(batch.column(i) for i in range(3)), strict=True):
            if out is None:
                name, record, written = uuid.uuid4().hex, 0, 0
                out = gzip.GzipFile(fileobj=files.open_output_stream(f"{path}/{name}.stream.gz", compression=None), mode="wb",
                                    compresslevel=1, mtime=0)
            payload, page = (html.as_py() or "").encode("utf-8", "replace"), page.as_py()
            digest, http = hashlib.sha1(payload), HTTP.format(length=len(payload)).encode()
            address = "".join((url.as_py() or "").split())
            out.write(RECORD.format(kind="response", page="" if page is None else page, url=address, more="",
                                    digest=b32encode(digest.digest()).decode(),
                                    length=len(http) + len(payload)).encode("utf-8", "replace"))
            for part in (http, payload, b"\r\n\r\n"):
                out.write(part)
            for column, value in zip(rows.values(), (name, record, page, len(payload), digest.hexdigest()), strict=True):
                column.append(value)
            record, written = record + 1, written + len(payload)
            if record >= ARCHIVE_RECORDS or written >= ARCHIVE_BYTES:
                out = _finish(out)
        yield pa.RecordBatch.from_pydict(rows, pa.schema([
            ("archive", pa.string()), ("record", pa.int64()), ("page_id", pa.int64()),
            ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]))
    if out is not None:
        _finish(out)


def _finish(out: gzip.GzipFile) -> None:
    target = out.fileobj
    out.close()
    target.close()


def normalise(source, target, index, revisits: dict[int, int | None]) -> None:
    """Rewrite a gzip stream of records with one member for each.

    ``source`` is read once, in chunks.  ``index`` gets a line with offset,
    length and id of each record.  ``revisits`` maps the number of a record to
    the page that has its payload; of such a record only the headers stay.
    """
    stream, at, number = gzip.GzipFile(fileobj=source), 0, 0
    while fields := read_headers(stream):
        member = zlib.compressobj(6, zlib.DEFLATED, 31)
        left, block = int(fields["content-length"]), b""
        if number in revisits:
            first = read_headers(stream)
            block = HTTP.format(length=first["content-length"]).encode()
            page = revisits[number]
            fields |= {"warc-type": "revisit", "content-length": str(len(block)),
                       "warc-refers-to": f"<urn:page:{'' if page is None else page}>",
                       "warc-profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
            skip = int(first["content-length"])
            while skip:
                skip -= len(stream.read(min(skip, CHUNK)))
            left = 0
        head = "\r\n".join([fields.pop(""), *(f"{k}: {v}" for k, v in fields.items()), "", ""])
        target.write(member.compress(head.encode("utf-8", "replace") + block))
        while left:
            data = stream.read(min(left, CHUNK))
            left -= len(data)
            target.write(member.compress(data))
        target.write(member.compress(b"\r\n\r\n") + member.flush())
        index.write(f"{at} {target.tell() - at} {fields['warc-record-id']}\n".encode())
        at, number = target.tell(), number + 1


def read_member(source, offset: int, length: int) -> tuple:
    """One record of a normalised archive: its page, payload size, digest, kind, referred page."""
    source.seek(offset)
    stream = gzip.GzipFile(fileobj=pa.BufferReader(source.read(length)))
    fields = read_headers(stream)
    size = int(read_headers(stream)["content-length"])
    page = lambda name: int(n) if (n := fields.get(name, "")[10:-1]) else None
    digest = b16encode(b32decode(fields["warc-payload-digest"][5:])).decode().lower()
    if fields["warc-type"] == "response":
        check, left = hashlib.sha1(), size
        while data := stream.read(min(left, CHUNK)):
            check.update(data)
            left -= len(data)
        if left or check.hexdigest() != digest:
            raise ValueError(f"damaged record at {offset}")
    return page("warc-record-id"), size, digest, fields["warc-type"], page("warc-refers-to")


def find_revisits(records: DataFrame) -> DataFrame:
    """``archive, revisits``: for each archive its records to store as revisits.

    Of equal payloads, the record with the largest page id is kept; of rows
    repeated under one id, the one that comes last.
    """
    rank = F.struct("page_id", "archive", "record")
    kept = (records.where(F.col("payload_bytes") >= LEAST_REVISIT).groupBy("payload_digest")
            .agg(F.max(rank).alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    revisits = (records.join(kept, "payload_digest").where(rank != F.col("kept"))
                .groupBy("archive").agg(F.collect_list(F.struct(
                    "record", F.col("kept.page_id").alias("page"))).alias("revisits")))
    return records.select("archive").distinct().join(revisits, "archive", "left")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` as normalised archives with index files to ``folder``.

    Returns ``archive``, the names of the files there.
    """
    def write(batches):
        yield from write_stream(batches, folder)

    def rewrite(batches):
        files, path = _files(folder)
        for batch in batches:
            names = []
            for name, revisits in zip(*(batch.column(i).to_pylist() for i in range(2)), strict=True):
                names.append(uuid.uuid4().hex)
                with (files.open_input_stream(f"{path}/{name}.stream.gz", compression=None) as source,
                      files.open_output_stream(f"{path}/{names[-1]}.warc.gz", compression=None) as target,
                      files.open_output_stream(f"{path}/{names[-1]}.index") as index):
                    normalise(source, target, index, {r["record"]: r["page"] for r in revisits or ()})
            yield pa.RecordBatch.from_pydict({"archive": names})

    records = pinned(pages.select("page_id", "url", "html").mapInArrow(
        write, "archive string, record long, page_id long, payload_bytes long, payload_digest string"))
    archives = pinned(find_revisits(records))
    # The rows are small whatever the archives weigh, so Spark would put them into one task.
    return pinned(archives.repartition(max(1, archives.count())).mapInArrow(rewrite, "archive string"))


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """One row per record of the archives, each read on its own by the index."""
    def read(batches):
        files, path = _files(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with (files.open_input_stream(f"{path}/{name}.index") as index,
                      files.open_input_file(f"{path}/{name}.warc.gz") as source):
                    rows = [read_member(source, *map(int, line.split()[:2])) for line in index.read().splitlines()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), kinds, strict=True)], names)

    kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return archives.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, "
                                     "record_type string, refers_to long")


def archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """Archive every page, and read the archives back, one row per page."""
    folder = f"{shared_folder(spark)}/archives-{uuid.uuid4().hex}"
    files, path = _files(folder)
    files.create_dir(path)
    return read_archives(write_archives(spark.read.parquet(f"{location}/pages.parquet"), folder), folder)


ship_by_value(__name__)
