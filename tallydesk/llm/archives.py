"""Web archives (WARC): a writer with one gzip member per record, and a reader that salvages damaged files.

The writer is Spark's text writer, so archives reach any file system with its usual
commit: a gzip member of less than 16 MiB ends in a zero byte, which serves as the
line separator. Longer records take several members.

The reader checks every member and record. Where a check fails, it looks for the
next valid member or version line, goes on from there, and reports the bytes in between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydesk.plans.storage import Staging, fresh_dir

MEMBER = b"\x1f\x8b\x08"
#: Bytes in a gzip member; below 16 MiB, so that the size it ends with has a zero as its last byte.
MEMBER_BYTES = 8 << 20
#: Payloads this long are stored once.
LEAST_SHARED = 1000
RECORDS_PER_FILE = 4000


def _sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _gzip(data: bytes) -> bytes:
    out = b""
    for at in range(0, len(data), MEMBER_BYTES):
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        out += packer.compress(data[at : at + MEMBER_BYTES]) + packer.flush()
    return out


def _record(page: dict, date: str) -> bytes:
    payload = page["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if page["refers_to"] is None else b"")
    head = [b"WARC/1.1", b"WARC-Type: " + (b"response" if page["refers_to"] is None else b"revisit"),
            f"WARC-Record-ID: <urn:page:{page['id']}>".encode(), f"WARC-Date: {date}".encode(),
            b"WARC-Target-URI: " + re.sub(rb"[\x00-\x20\x7f]", lambda m: b"%%%02X" % m[0][0], (page["url"] or "about:blank").encode()),
            b"WARC-Payload-Digest: sha1:" + base64.b32encode(bytes.fromhex(page["digest"])),
            b"WARC-Block-Digest: sha1:" + _sha1(block).encode()]
    if page["refers_to"] is not None:
        head += [b"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{page['refers_to']}>".encode()]
    head += [b"Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}".encode()]
    return b"\r\n".join(head) + b"\r\n\r\n" + block + b"\r\n\r\n"


def _write(date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                members = [_gzip(_record(page, date))[:-1] for page in batch.slice(at, 256).to_pylist()]
                yield pa.record_batch([pa.array(members, pa.binary())], names=["member"])

    return run


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                  date: str = "1970-01-01T00:00:00Z") -> None:
    """Write each page as a record of gzipped WARC files in ``folder``, which must not exist.

    The payload is the column's text in UTF-8, or nothing if it is null. Of equal payloads of at
    least 1000 bytes only that of the largest id is written; the other records are revisits that refer to it.
    Rows without an id are written with their payload and read back without an id. Rows that repeat an id and a payload
    are written as often as they occur.
    """
    staging = Staging(pages.sparkSession, "archive")
    payload = F.coalesce(F.col(payload_col).cast("string").cast("binary"), F.lit(b""))
    known = pages.select(F.col(id_col).cast("bigint").alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    known = known.withColumn("digest", F.sha1("payload"))
    slim = known.filter(F.octet_length("payload") >= LEAST_SHARED).select("id", "digest")
    shared = staging.keep(slim.groupBy("digest").agg(F.max("id").alias("refers_to"), F.min("id").alias("_first"))
                          .filter("_first < refers_to").drop("_first"))
    revisits = staging.keep(slim.join(shared, "digest").filter("id < refers_to").select("id", "digest", "refers_to").distinct())
    (
        known.join(revisits, ["id", "digest"], "left").select("id", "url", "payload", "digest", "refers_to")
        .mapInArrow(_write(date), "member binary").select(F.col("member").cast("string"))
        .write.option("lineSep", "\0").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)
    )


VERSION = re.compile(rb"WARC/1\.\d\r\n")


def _parse(data: bytes, at: int = 0) -> tuple[dict[str, str], bytes, int]:
    """Headers, block and end of the record at ``at``; a ValueError says what is wrong."""
    if not VERSION.match(data, at):
        raise ValueError("no version line")
    end = data.find(b"\r\n\r\n", at)
    lines = data[at : max(end, at)].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    if end < 0 or not re.fullmatch("[0-9]+", headers.get("content-length", "")):
        raise ValueError("no complete header")
    stop = end + 4 + int(headers["content-length"])
    if data[stop : stop + 4] != b"\r\n\r\n":
        raise ValueError("block of another length")
    block = data[end + 4 : stop]
    digest = headers.get("warc-block-digest", "")
    if digest.startswith("sha1:") and digest[5:] != _sha1(block):
        raise ValueError("wrong digest")
    return headers, block, stop + 4


def _unpack(data: memoryview, at: int) -> tuple[bytes, int]:
    """The content of the gzip member at ``at``, and its end."""
    reader, parts = zlib.decompressobj(31), []
    while not reader.eof:
        if at >= len(data):
            raise ValueError("cut member")
        try:
            parts.append(reader.decompress(data[at : at + 65536]))
        except zlib.error as error:
            raise ValueError(f"bad member: {error}") from error
        at = min(at + 65536, len(data))
    return b"".join(parts), at - len(reader.unused_data)


def _member(data: bytes, view: memoryview, at: int) -> tuple[list[tuple], int]:
    """``(headers, block, problem)`` of what the gzip member at ``at`` holds, and its end.

    That is one record, which goes on in the next members if it is long. If a file was compressed as a whole, it
    is all of its records, with the gaps between them.
    """
    content, end = _unpack(view, at)
    while True:
        try:
            headers, block, length = _parse(content)
        except ValueError:
            if len(content) % MEMBER_BYTES or not data.startswith(MEMBER, end):
                break
            more, end = _unpack(view, end)
            content += more
            continue
        if length == len(content):
            return [(headers, block, None)], end
        break
    held = [(headers, block, problem) for _, _, headers, block, problem in salvage(content)]
    if all(headers is None for headers, _, _ in held):
        raise ValueError(held[0][2] if held else "empty member")
    return held, end


def salvage(data: bytes) -> Iterator[tuple[int, int, dict[str, str] | None, bytes | None, str | None]]:
    """``(offset, length, headers, block, problem)`` of each record, and of each gap, which has only a problem.

    Records and gaps that share a gzip member have its place.
    """
    view, at, gap, problem = memoryview(data), 0, None, None
    mark = re.compile(re.escape(MEMBER) + b"|" + VERSION.pattern)
    while at < len(data):
        try:
            if data.startswith(MEMBER, at):
                held, end = _member(data, view, at)
            else:
                headers, block, end = _parse(data, at)
                held = [(headers, block, None)]
        except ValueError as error:
            if gap is None:
                gap, problem = at, str(error)
            found = mark.search(data, at + 1)
            at = found.start() if found else len(data)
            continue
        if gap is not None:
            yield gap, at - gap, None, None, problem
            gap = None
        for record in held:
            yield at, end - at, *record
        at = end
    if gap is not None:
        yield gap, len(data) - gap, None, None, problem


def payload_of(headers: dict[str, str], block: bytes) -> tuple[int, str]:
    """Size and hexadecimal SHA-1 of the payload that a record holds or, as a revisit, refers to."""
    http = headers.get("content-type", "").startswith("application/http")
    head, _, payload = block.partition(b"\r\n\r\n") if http else (b"", b"", block)
    if headers.get("warc-type") != "revisit":
        return len(payload), hashlib.sha1(payload).hexdigest()
    size = re.search(rb"(?i)\r\ncontent-length: *(\d+)", head)
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    return int(size[1]) if size else 0, base64.b32decode(digest).hex()


SCHEMA = pa.schema([
    ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("headers", pa.map_(pa.string(), pa.string())),
    ("block", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("problem", pa.string())])


def _rows(found: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*found, strict=True), SCHEMA, strict=True)], schema=SCHEMA)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            file, held, size = batch.column(0)[row].as_py(), [], 0
            for offset, length, headers, block, problem in salvage(batch.column(1)[row].as_py()):
                payload = (None, None) if headers is None else payload_of(headers, block)
                held.append((file, offset, length, headers and list(headers.items()), block, *payload, problem))
                size += len(block or b"")
                if size > 4 << 20:
                    yield _rows(held)
                    held, size = [], 0
            if held:
                yield _rows(held)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the WARC files in ``folder``, gzipped by member or plain, and the gaps between them.

    Returns ``file, offset, length, headers`` (a map with lower-case names), ``block, payload_bytes,
    payload_digest`` (hexadecimal SHA-1) and ``problem``. A gap, bytes that hold no valid record, has
    only its place and what was wrong at its start. A file is read as a whole, so archives
    should have at most a few hundred megabytes. An empty file gives nothing.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(_read, "file string, offset bigint, length bigint, headers map<string,string>, block binary, "
                                   "payload_bytes bigint, payload_digest string, problem string")


def archived_pages(records: DataFrame) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` of the records that :func:`write_archive` wrote."""

    def page(header: str) -> Column:
        return F.regexp_extract(F.col("headers")[header], r"<urn:page:(-?\d+)>", 1).try_cast("bigint")

    return records.filter("headers IS NOT NULL").select(
        page("warc-record-id").alias("page_id"), "payload_bytes", "payload_digest", F.col("headers")["warc-type"].alias("record_type"),
        F.when(F.col("headers")["warc-type"] == "revisit", page("warc-refers-to")).alias("refers_to"))


def archived_page_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes a folder's ``pages`` table as web archives and reads them back."""
    folder = fresh_dir(spark, "page-archives")
    write_archive(spark.read.parquet(f"{source_dir}/pages.parquet"), folder)
    return archived_pages(read_archive(spark, folder))
