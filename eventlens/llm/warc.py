"""Web archives (WARC 1.0): writing pages with revisit records, and reading archives in blocks.

The words that start a record can also stand inside a page. Each task therefore only notes, for every
place in its block that looks like a record, where the records from there on leave the block. Pointer
jumping from the start of the file tells at which place each block is truly entered, and reading
starts there.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.batches import text_or_empty
from eventlens.llm.storage import BLOCK_BYTES, NewFile, file_blocks, read_at
from eventlens.session import materialize, ship_package

MAGIC = b"WARC/1.0\r\n"
#: Bytes after which a task starts its next archive.
FILE_BYTES = 1 << 30
#: Bytes read after a block for the end of its last header; more where that is longer.
HEADER_BYTES = 1 << 16
#: Bits of the filter that tells which payloads may be repeated.
FILTER_BITS = 1 << 27
#: What a URL can't hold in a header line.
_UNSAFE = re.compile("[\x00-\x20\x7f]")
_LENGTH = re.compile(rb"\r\nContent-Length: *(\d{1,18})\r\n", re.I)


def possibly_in(digest: str, digests: DataFrame) -> tuple[DataFrame, Column, Column]:
    """A filter of fixed size for a column of ``digests``: its rows, the condition to join them on, and the test.

    The test holds for every digest in it and, as long as they are few against ``FILTER_BITS``, for few others.
    """
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(FILTER_BITS)) + 1
    bits = digests.select(place(digest).alias("_place")).groupBy(F.bitmap_bucket_number("_place").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bits"))
    at = F.bitmap_bit_position(place(digest))
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return bits, F.bitmap_bucket_number(place(digest)) == F.col("_bucket"), F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))


def with_revisits(pages: DataFrame, id_column: str = "page_id", html_column: str = "html", least_bytes: int = 0) -> DataFrame:
    """``page_id, url, digest, payload, refers_to``: of equal payloads of ``least_bytes`` or more, all but the one
    with the smallest id refer to that.

    Only pages whose digest passes a filter of the repeated ones go through a shuffle; the others stay where they are.
    """
    rows = pages.select(F.col(id_column).alias("page_id"), F.col("url").cast("string").alias("url"), text_or_empty(html_column).cast("binary").alias("payload"))
    rows = rows.select("page_id", "url", F.sha1("payload").alias("digest"), "payload")
    first = materialize(rows.filter(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
                        .filter("n > 1").drop("n"))
    bits, on, test = possibly_in("digest", first)
    # At most FILTER_BITS / 8 bytes, whatever the number of pages.
    tested = rows.join(F.broadcast(bits), on, "left").withColumn("maybe", test).select(*rows.columns, "maybe")
    refers = F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))
    alone = tested.filter(~F.col("maybe")).select(*rows.columns, F.lit(None).cast(rows.schema["page_id"].dataType).alias("refers_to"))
    return alone.unionByName(tested.filter("maybe").join(first, "digest", "left").select(*rows.columns, refers.alias("refers_to")))


def record(page_id: object, url: str | None, page: bytes, digest: bytes, refers_to: object, date: str) -> bytes:
    """One archive record. A revisit holds the response's HTTP header, with the payload's length, but no payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(page)
    block = http if refers_to is not None else http + page
    lines = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{base64.b32encode(digest).decode()}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        lines.insert(2, f"WARC-Target-URI: {_UNSAFE.sub(lambda c: quote(c[0]), url)}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"]
    return MAGIC + "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write the rows of ``with_revisits`` to archives in a shared folder; ``file, bytes`` of each."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, made = None, []
        for batch in batches:
            for page_id, url, digest, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                out = out or NewFile(folder, ".warc")
                out.write(record(page_id, url, payload, bytes.fromhex(digest), refers_to, date))
                if out.tell() >= file_bytes:
                    made.append((out.name, out.tell()))
                    out = out.close()
        if out:
            made.append((out.name, out.tell()))
            out.close()
        if made:
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in made]), pa.array([b for _, b in made])], names=["file", "bytes"])

    ship_package(pages.sparkSession)
    # Computed once: a second evaluation would write the archives again.
    return materialize(pages.mapInArrow(write, "file string, bytes long"))


def read_block(folder: str, file: str, start: int, size: int) -> bytes:
    """The bytes of a block and on to an empty line after it, so that headers that start in it are whole."""
    more = HEADER_BYTES
    while True:
        data = read_at(folder, file, start, size + more)
        if len(data) < size + more or data.find(b"\r\n\r\n", size) >= 0:
            return data
        more *= 4


def successor(data: bytes, at: int, limit: int | None = None) -> int | None:
    """Where the record that seems to start at ``at`` would end; None if it has no proper header before ``limit``."""
    end = data.find(b"\r\n\r\n", at, limit)
    length = _LENGTH.search(data, at, end + 2) if end >= 0 else None
    return end + 8 + int(length[1]) if length else None


def exits(data: bytes, size: int) -> Iterator[tuple[int, int]]:
    """For each place in the first ``size`` bytes that looks like a record: where the chain of records
    from there leaves those bytes. Chains that break off lead nowhere and are left out."""
    places, at = [], data.find(MAGIC)
    while 0 <= at < size:
        places.append(at)
        at = data.find(MAGIC, at + 1)
    out: dict[int, int | None] = {}
    # A header can hold the words once more, at the end of its URL, but not twice.
    for at, limit in reversed(list(zip(places, [*places[2:], None, None]))):
        after = successor(data, at, limit)
        out[at] = after if after is None or after >= size else out.get(after)
        if out[at] is not None:
            yield at, out[at]


def entries(files: DataFrame, folder: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``file, at``: the first true record of every block that has one."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start, size in zip(*(batch.column(c).to_pylist() for c in ("file", "start", "size"))):
                found = [(start + a, start + b) for a, b in exits(read_block(folder, file, start, size), size)]
                yield pa.RecordBatch.from_arrays([pa.array([file] * len(found), pa.string()), pa.array([a for a, _ in found], pa.int64()),
                                                  pa.array([b for _, b in found], pa.int64())], names=["file", "at", "to"])

    jumps = materialize(file_blocks(files, block_bytes).mapInArrow(search, "file string, at long, to long"))
    reached = files.filter("bytes > 0").select("file", F.lit(0).cast("long").alias("at"))
    most = files.agg(F.max("bytes")).first()[0] or 0
    # After k turns, reached has the first 2^k blocks of each chain, and a jump crosses as many.
    for _ in range(((most - 1) // block_bytes).bit_length() if most else 0):
        reached = materialize(reached.unionByName(reached.join(jumps, ["file", "at"]).select("file", F.col("to").alias("at"))))
        on = jumps.select("file", F.col("at").alias("to"), F.col("to").alias("further"))
        jumps = materialize(jumps.join(on, ["file", "to"]).select("file", "at", F.col("further").alias("to")))
    return reached.join(files, "file").filter("at < bytes").select("file", "at")


_SCHEMA = "page_id string, url string, record_type string, payload_bytes long, payload_digest string, refers_to string, payload binary"


def read_archives(files: DataFrame, folder: str, payloads: bool = True, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every record of the archives: ids and URL as text, type, length and digest of the full payload.

    The digest of a response is taken from its payload as read, and must equal that in its header, or
    reading fails; a revisit's comes from its header. ``payload`` is NULL for revisits and without ``payloads``.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in _SCHEMA.split(", ")]
        kinds = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.binary()]
        for batch in batches:
            for file, at in zip(batch.column("file").to_pylist(), batch.column("at").to_pylist()):
                rows = list(_records(folder, file, at, (at // block_bytes + 1) * block_bytes, payloads))
                for k in range(0, len(rows), 500):
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[k:k + 500]), kinds)], names=names)

    ship_package(files.sparkSession)
    return entries(files, folder, block_bytes).repartition("file", "at").mapInArrow(read, _SCHEMA)


def _records(folder: str, file: str, at: int, end: int, payloads: bool) -> Iterator[tuple]:
    """The records that start from ``at`` to before ``end``."""
    data, start = read_block(folder, file, at, end - at), at
    while at < end and at - start < len(data):
        after = successor(data, at - start)
        if after is None:
            raise ValueError(f"{file}: no record at byte {at}")
        one = data[at - start:after] if after <= len(data) else read_at(folder, file, at, after - (at - start))
        header, _, block = one.partition(b"\r\n\r\n")
        http, _, payload = block[:-4].partition(b"\r\n\r\n")
        named = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        digest, refers_to = named["WARC-Payload-Digest"].removeprefix("sha1:"), named.get("WARC-Refers-To")
        if response := named["WARC-Type"] == "response":
            if digest != base64.b32encode(hashlib.sha1(payload).digest()).decode():
                raise ValueError(f"{file}: the payload at byte {at} doesn't match its digest")
        yield (named["WARC-Record-ID"][10:-1] or None, named.get("WARC-Target-URI"), named["WARC-Type"], int(_LENGTH.search(http + b"\r\n")[1]),
               digest, refers_to and refers_to[10:-1], payload if payloads and response else None)
        at = start + after


def archive_round_trip(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages to archives in ``folder`` and return their records as read back, without payloads.

    NULL html is an empty payload; blanks and control characters in a URL come back as escapes. Pages that repeat the smallest id of their payload are all responses.
    Columns other than ``page_id``, ``url`` and ``html`` are ignored; an empty table gives no record.
    """
    kind = pages.schema["page_id"].dataType
    files = write_archives(with_revisits(pages), folder)
    return read_archives(files, folder, payloads=False).select(
        F.col("page_id").cast(kind), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind), "url")
