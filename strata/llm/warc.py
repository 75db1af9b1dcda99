"""Write web pages as WARC archives, and read archives back even if damaged.

The writer makes one gzip member per record.  A page whose payload another page
already has becomes a revisit record that refers to it.  The reader checks every
record: member, version line, headers, length and digest.  Where a check fails,
it searches for the next place at which a whole record can be read, goes on from
there, and logs the bytes in between as a gap.  Of a damaged member with several
records, it keeps those that pass the checks.

Files are opened by their URI, so archives can lie in any store that Arrow reaches.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import suppress

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import stored, table, whole_text
from strata.session import scratch_folder

MIN_SHARED_BYTES = 100
FILE_BYTES = 256 << 20
CRAWLED_AT = "2025-01-01T00:00:00Z"
_READ = 1 << 16
# Bound for headers among bytes that may be damaged; in an intact gzip member they can have any length.
_MAX_HEADER = 1 << 20
_MEMBER, _VERSION = b"\x1f\x8b\x08", b"WARC/1."
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE = "urn:page:"


class DamagedRecord(Exception):
    """Why no record can be read at a place."""


# -- records -------------------------------------------------------------------------

def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None = None) -> bytes:
    """One response record, or a revisit record (headers only) if ``refers_to`` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{_PAGE}{'' if page_id is None else page_id}>",
             f"WARC-Date: {CRAWLED_AT}", "Content-Type: application/http; msgtype=response",
             f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}",
             f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}", f"Content-Length: {len(block)}"]
    if url:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if revisit:
        lines += [f"WARC-Refers-To: <{_PAGE}{refers_to}>", f"WARC-Profile: {_REVISIT_PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _digest_fits(labelled: str, block: bytes) -> bool:
    """Whether a SHA-1 or SHA-256 digest, in hex or base32, is that of the block; other kinds aren't checked."""
    kind, _, digest = labelled.lower().partition(":")
    kind = kind.strip().replace("-", "")
    if kind not in ("sha1", "sha256"):
        return True
    own = hashlib.new(kind, block).digest()
    return digest.strip().rstrip("=") in (own.hex(), base64.b32encode(own).decode().lower().rstrip("="))


def _parse(read, max_header: float = _MAX_HEADER) -> tuple[dict[str, str], bytes, int]:
    """Headers, block and length of the record that starts at ``read(0, ...)``; raises if a check fails."""
    head = read(0, _READ)
    if not re.match(rb"WARC/1\.\d\r\n", head):
        raise DamagedRecord("no version line")
    while (end := head.find(b"\r\n\r\n")) < 0:
        more = read(len(head), len(head)) if len(head) < max_header else b""
        if not more:
            raise DamagedRecord("headers don't end")
        head += more
    headers = _headers(head[:end])
    if not headers.get("content-length", "").isdecimal():
        raise DamagedRecord("no length")
    length = int(headers["content-length"])
    body = read(end + 4, length + 4)
    if len(body) < length + 4 or body[length:] != b"\r\n\r\n":
        raise DamagedRecord("length doesn't fit")
    block = body[:length]
    if not _digest_fits(headers.get("warc-block-digest", ""), block):
        raise DamagedRecord("digest doesn't fit")
    return headers, block, end + 8 + length


def _member(file: pa.NativeFile, at: int) -> tuple[bytes, int, str | None]:
    """Content and length of the gzip member at an offset, and what is wrong with it; if so, all that can be decompressed."""
    stream, content, used = zlib.decompressobj(31), [], 0
    while not stream.eof:
        data = file.read_at(_READ, at + used)
        if not data:
            return b"".join(content), used, "member is cut off"
        before = stream.copy()
        try:
            content.append(stream.decompress(data))
        except zlib.error:
            # A failed call returns nothing, so the bytes up to the failure go in one by one.
            with suppress(zlib.error):
                for i in range(len(data)):
                    content.append(before.decompress(data[i:i + 1]))
            return b"".join(content), used, "member is damaged"
        used += len(data) - len(stream.unused_data)
    return b"".join(content), used, None


def _packed_length(file: pa.NativeFile, at: int, size: int) -> int:
    """How many bytes of the member at an offset hold the first ``size`` bytes of its content."""
    stream, used = zlib.decompressobj(31), 0
    while True:
        data, before = file.read_at(_READ, at + used), stream.copy()
        with suppress(zlib.error):
            n = len(stream.decompress(data, size))
            if data and n < size:
                size, used = size - n, used + len(data)
                continue
        for i in range(len(data)):
            size -= len(before.decompress(data[i:i + 1]))
            if size <= 0:
                return used + i + 1
        return used + len(data)


def _records_inside(content: bytes, max_header: float) -> Iterator[tuple]:
    """(start, end, headers, block, None) per record of a member's content and (start, end, None, None, reason) per gap."""
    at, gap, reason = 0, None, ""
    while at < len(content):
        try:
            headers, block, length = _parse(lambda skip, n, at=at: content[at + skip:at + skip + n], max_header)
        except DamagedRecord as problem:
            if gap is None:
                gap, reason = at, str(problem)
            at = content.find(_VERSION, at + 1)
            if at < 0:
                break
            continue
        if gap is not None:
            yield gap, at, None, None, reason
            gap = None
        yield at, at + length, headers, block, None
        at += length
    if gap is not None:
        yield gap, len(content), None, None, reason


def _next_start(file: pa.NativeFile, at: int, size: int) -> int:
    """The next offset from ``at`` on where a member or version line may start."""
    while at < size:
        data = file.read_at(_READ, at)
        if places := [p for p in (data.find(_MEMBER), data.find(_VERSION)) if p >= 0]:
            return at + min(places)
        at += max(1, len(data) - len(_VERSION) + 1)
    return size


def read_records(file: pa.NativeFile) -> Iterator[tuple]:
    """(offset, length, headers, block, None) per record and (offset, length, None, None, reason) per gap.

    Records and gaps inside a gzip member have the member's offset and length.  If the member
    itself is damaged, its length reaches to the end of the last record that was read from it.
    """
    at, size, gap, reason = 0, file.size(), None, ""
    while at < size:
        try:
            if file.read_at(3, at) == _MEMBER:
                content, length, damage = _member(file, at)
                inside = list(_records_inside(content, _MAX_HEADER if damage else math.inf))
                whole = [end for _, end, headers, _, _ in inside if headers]
                if not whole and (damage or inside):
                    raise DamagedRecord(damage or inside[0][4])
                if damage:
                    # What follows the last whole record is searched like any other bytes.
                    inside = [x for x in inside if x[1] <= whole[-1]]
                    length = _packed_length(file, at, whole[-1])
                records = [(at, length, *found) for _, _, *found in inside]
            else:
                headers, block, length = _parse(lambda skip, n, at=at: file.read_at(n, at + skip))
                records = [(at, length, headers, block, None)]
        except DamagedRecord as problem:
            if gap is None:
                gap, reason = at, str(problem)
            at = _next_start(file, at + 1, size)
            continue
        if gap is not None:
            yield gap, at - gap, None, None, reason
            gap = None
        yield from records
        at += length
    if gap is not None:
        yield gap, size - gap, None, None, reason


# -- archives ------------------------------------------------------------------------

def _open_store(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", uri))


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url",
                   html_column: str = "html", file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write every row as a record to .warc.gz files under ``folder``; returns their ``path`` and ``records``.

    Of equal payloads of at least 100 bytes, the one with the smallest id is written
    whole.  A task that runs again writes new files, and only the files of the run
    that counts are in the returned list.  NULL html is an empty payload; rows
    without an id are written whole.  Other columns are ignored.
    """
    rows = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).cast("string").alias("url"),
                        whole_text(html_column).alias("html"))
    digests = stored(rows.where(F.octet_length("html") >= MIN_SHARED_BYTES)
                     .select("page_id", F.unhex(F.sha2("html", 256)).alias("digest")), "payloads")
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = stored(digests.join(firsts, "digest").where("page_id > refers_to")
                      .select("page_id", "digest", "refers_to").distinct(), "revisits")
    same = (rows["page_id"] == revisits["page_id"]) & (F.unhex(F.sha2(rows["html"], 256)) == revisits["digest"])
    records = rows.join(revisits, same, "left").select(rows["page_id"], "url", "html", "refers_to")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _open_store(folder)
        store.create_dir(root)
        out, path, n = None, "", 0
        for batch in batches:
            for page_id, url, html, refers_to in batch.astype(object).where(batch.notna(), None).itertuples(index=False):
                if out is None:
                    path, n = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(path, compression=None)
                out.write(gzip.compress(record_bytes(None if page_id is None else int(page_id), url, html.encode("utf-8", "replace"),
                                                     None if refers_to is None else int(refers_to)), 6, mtime=0))
                n += 1
                if out.tell() >= file_bytes:
                    out.close()
                    out = None
                    yield pd.DataFrame({"path": [path], "records": [n]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [path], "records": [n]})

    return stored(records.mapInPandas(write, "path string, records long"), "archives")


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """Records and gaps of the archives whose ``path`` is listed (in the store of ``folder``).

    Returns ``path``, ``offset``, ``length``, ``gap`` (why these bytes were skipped, NULL for
    records), ``record_type``, ``record_id``, ``refers_to``, ``url``, ``payload``, ``payload_bytes``
    and ``payload_digest`` (SHA-256, hex).  The last two describe the full payload, of
    revisits too, which have no payload of their own.
    """
    schema = ("path string, offset long, length long, gap string, record_type string, record_id string, refers_to string, "
              "url string, payload binary, payload_bytes long, payload_digest string")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in schema.split(", ")]
        store, _ = _open_store(folder)
        for path in (p for batch in batches for p in batch["path"]):
            rows, held = [], 0
            with store.open_input_file(path) as file:
                for offset, length, headers, block, gap in read_records(file):
                    rows.append((path, offset, length, gap, *([None] * 7 if headers is None else _described(headers, block))))
                    held += len(block or b"")
                    if held > 16 << 20 or len(rows) >= 5000:
                        yield pd.DataFrame(rows, columns=names)
                        rows, held = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=names)

    # A file each: the list is short and every file is a lot of work.
    return files.select("path").repartition(max(1, files.count()), "path").mapInPandas(read, schema)


def _described(headers: dict[str, str], block: bytes) -> tuple:
    kind = headers.get("warc-type")
    http, _, payload = block.partition(b"\r\n\r\n") if headers.get("content-type", "").startswith("application/http") else (b"", b"", block)
    size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    if kind == "revisit":
        length = _headers(http).get("content-length", "")
        size = int(length) if length.isdecimal() else None
        digest = headers.get("warc-payload-digest", "").removeprefix("sha256:") or None
        payload = None
    return (kind, headers.get("warc-record-id", "").strip("<>"), headers.get("warc-refers-to", "").strip("<>") or None,
            headers.get("warc-target-uri"), payload, size, digest)


def _page(record: str) -> F.Column:
    return F.expr(f"try_cast(nullif(replace({record}, '{_PAGE}', ''), '') AS BIGINT)")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and describe the record of every page."""
    archive = scratch_folder(spark, "warc")
    records = read_archives(write_archives(table(spark, folder, "pages"), archive), archive)
    return records.where("gap is null").select(_page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                                               _page("refers_to").alias("refers_to"))
