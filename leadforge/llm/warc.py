"""WARC archives with an index of their records, and range reads by that index.

Each task writes its pages as gzip members to archives of bounded size and
returns one index row per record: archive, offset, length, URL and digest.
Readers sort the index rows they select by place, join neighbouring ranges into
one read, and parse the records in it.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadforge.functions._shipping import ship_by_value
from leadforge.llm.tables import stored
from leadforge.llm.worker import row_blocks, text_buffer
from leadforge.sources.tables import require_columns

ship_by_value(__name__)

ARCHIVE_BYTES = 256 << 20
GAP_BYTES = 64 << 10  # ranges closer than this are read as one
READ_BYTES = 8 << 20
READER_BYTES = 16 << 20  # compressed records that one task reads
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNSAFE = re.compile(r"[\x00-\x20\x7f]")

INDEX = "archive string, offset long, length long, page_id long, url string, digest string"
RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
RECORD_NAMES = [column.split()[0] for column in RECORD.split(", ")]


def _store(uri: str):
    """(file system, path) of a folder or file named as Spark names it."""
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(re.sub(r"^file:/(?!//)/*", "file:///", uri) if ":" in uri else f"file://{uri}")


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> tuple[bytes, str]:
    """One WARC record and its payload digest; a revisit (``refers_to``) leaves the payload out."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    revisit = refers_to is not None
    block = HTTP_HEAD if revisit else HTTP_HEAD + payload
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url) if url else None),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("WARC-Payload-Length", str(len(payload))),
        ("WARC-Profile", PROFILE if revisit else None),
        ("WARC-Refers-To", f"<urn:page:{refers_to}>" if revisit else None),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", digest


def parse_record(raw: bytes) -> tuple:
    """page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload of a record."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    number = lambda name: int(n) if (n := fields.get(name, "").removeprefix("<urn:page:").rstrip(">")) else None
    digest, kind, size = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"], int(fields["WARC-Payload-Length"])
    payload = None
    if kind == "response":
        payload = block.partition(b"\r\n\r\n")[2]
        if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest or len(payload) != size:
            raise ValueError(f"record {fields['WARC-Record-ID']}: payload and digest differ")
    return number("WARC-Record-ID"), fields.get("WARC-Target-URI"), size, digest, kind, number("WARC-Refers-To"), payload


def write_archives(pages: DataFrame, folder: str, smallest_revisit: int = 0) -> DataFrame:
    """Write a record per row of ``pages(page_id, url, html)`` below ``folder``; return the index.

    Of pages with equal payloads of at least ``smallest_revisit`` bytes, that with
    the largest page_id is written whole and the others refer to it.  A null html
    is an empty payload.  Rows that repeat the largest page_id are each written
    whole; a row without a page_id refers to the others of its payload.
    ``folder`` must be open to every executor, in a store that pyarrow reads.
    """
    require_columns(pages, ["page_id", "url", "html"], "pages")
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
    )
    copies = (
        rows.where(F.octet_length("html") >= smallest_revisit)
        .groupBy(F.sha1(F.col("html").cast("binary")).alias("copy"))
        .agg(F.max("page_id").alias("whole"), F.count("*").alias("n")).where("n > 1 AND whole IS NOT NULL").drop("n")
    )
    # Only keys are joined by payload; html follows by page, so a very common one is spread.
    keyed = rows.withColumn("copy", F.sha1(F.col("html").cast("binary"))).withColumn("page", F.coalesce("page_id", F.xxhash64("url")))
    repeated = stored(keyed.select("page", "copy").distinct().join(stored(copies, "copies"), "copy"), "repeated")
    marked = keyed.join(repeated, ["page", "copy"], "left")
    marked = marked.select("page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("whole")), F.col("whole")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        store, root = _store(folder)
        store.create_dir(root, recursive=True)
        out, name, at = None, "", 0
        for batch in batches:
            raw, offsets = text_buffer(batch.column(2))
            for first, last in row_blocks(offsets, READ_BYTES):
                index = []
                for k in range(first, last):
                    if out is None or at >= ARCHIVE_BYTES:
                        if out is not None:
                            out.close()
                        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{root}/{name}", compression=None)
                    page, url, refers = (batch.column(c)[k].as_py() for c in (0, 1, 3))
                    record, digest = record_bytes(page, url, raw[offsets[k] : offsets[k + 1]].tobytes(), refers, date)
                    pack = zlib.compressobj(4, zlib.DEFLATED, 31)
                    member = pack.compress(record) + pack.flush()
                    out.write(member)
                    index.append((f"{folder}/{name}", at, len(member), page, url, digest))
                    at += len(member)
                out.flush()
                columns = list(zip(*index))
                kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, kinds)],
                    names=["archive", "offset", "length", "page_id", "url", "digest"],
                )
        if out is not None:
            out.close()

    return stored(marked.mapInArrow(run, INDEX), "archive-index")


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """(archive, start, end, records) of each read, from index rows sorted by place."""
    name, start, end, records = "", 0, 0, []
    for batch in batches:
        for archive, offset, length in zip(*(batch.column(k).to_pylist() for k in range(3))):
            if records and (archive != name or offset > end + GAP_BYTES or offset + length - start > READ_BYTES):
                yield name, start, end, records
                records = []
            if not records:
                name, start, end = archive, offset, offset
            records.append((offset, length))
            end = max(end, offset + length)
    if records:
        yield name, start, end, records


def read_records(index: DataFrame) -> DataFrame:
    """The records of the selected index rows; a revisit has a null payload."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        opened, source = None, None
        for name, start, end, records in _ranges(batches):
            if name != opened:
                store, path = _store(name)
                opened, source = name, store.open_input_file(path)
            source.seek(start)
            raw = source.read(end - start)
            found = [parse_record(zlib.decompress(raw[o - start : o - start + n], 31)) for o, n in records]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), kinds)], names=RECORD_NAMES)

    places = index.select("archive", "offset", "length")
    # Tasks are dealt by the size of what they read, not of the index.
    readers = (places.agg(F.sum("length")).first()[0] or 0) // READER_BYTES + 1
    return places.repartitionByRange(readers, "archive", "offset").sortWithinPartitions("archive", "offset").mapInArrow(run, RECORD)
