"""WARC archives and a two-level index of their captures.

Archives hold one gzip member per record. Pages with equal payloads are stored once; the others are
revisits that name the stored one. The index sorts the captures by reversed-host URL keys into
compressed blocks, in one file per range of keys. Each file ends with a sparse directory, the first
key of every block. A look-up goes by the files' key ranges to a directory, by binary search to a
block, by binary search in it to a capture, and fetches only that record's bytes.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from operator import itemgetter
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.store import create_folder, file_system, fresh_file
from starmart.session import stored

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Captures to a block of the index, bytes of an archive fetched at once where records adjoin, and bytes for a task.
BLOCK, FETCH, SHARE = 1000, 4 << 20, 32 << 20


def url_key(url: str | None) -> str:
    """Reversed host, then the rest: http://www.Example.com/a?b is com,example,www)/a?b. Null has an empty key."""
    url = (url or "").strip()
    try:
        parts = urlsplit(url if "//" in url else f"//{url}")
        host, port = (parts.hostname or "").rstrip("."), parts.port
    except ValueError:
        return url.lower()
    rest = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    return (",".join(reversed(host.split("."))) + (f":{port}" if port not in (None, 80, 443) else "") + ")" + rest) if url else ""


def record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record as a gzip member; ``refers_to`` makes it a revisit, without payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{'' if page is None else page}>"),
              ("WARC-Date", date), ("WARC-Target-URI", target), ("WARC-Payload-Digest", f"sha1:{digest}"),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    if refers_to is not None:
        fields += [("WARC-Profile", PROFILE), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields if v != "") + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def parse_record(member: bytes) -> dict:
    """Fields of a record, its payload and the payload's full size; raises ValueError if the payload is damaged."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    whole = fields["WARC-Type"] == "response"
    if whole and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
    number = {k: re.search(r"-?\d+|$", fields.get(k, ""))[0] for k in ("WARC-Record-ID", "WARC-Refers-To")}
    return {"page_id": int(number["WARC-Record-ID"]) if number["WARC-Record-ID"] else None, "url": fields.get("WARC-Target-URI"),
            "record_type": fields["WARC-Type"], "payload_digest": digest, "payload_bytes": size,
            "refers_to": int(number["WARC-Refers-To"]) if number["WARC-Refers-To"] else None, "payload": payload if whole else None}


CAPTURES = "key string, page_id long, file string, at long, size long"


def write_archives(pages: DataFrame, key: str, url: str, html: str, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per page and return the stored list of captures: key, page_id, file, at, size.

    Of the pages with the same payload, the one with the largest key holds it; null is an empty payload.
    Rows that repeat that key hold it too.
    """
    create_folder(folder)
    rows = pages.select(F.col(key).cast("long").alias("id"), F.col(url).alias("url"), F.col(html).alias("html"),
                        F.sha1(F.coalesce(F.col(html), F.lit(""))).alias("digest"))
    holders = stored(rows.groupBy("digest").agg(F.max("id").alias("holder")), "payload-holders")
    joined = rows.join(holders, "digest").select("id", "url", "html", F.when(F.col("id") < F.col("holder"), F.col("holder")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = fresh_file(folder, TaskContext.get().partitionId(), ".warc.gz")
        system, path = file_system(name)
        out, at = None, 0
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                found = []
                for page, link, text, refers_to in zip(*(c.to_pylist() for c in batch.slice(i, 500).columns), strict=True):
                    out = out or system.open_output_stream(path, compression=None)
                    member = record(page, link, (text or "").encode(), refers_to, date)
                    out.write(member)
                    found.append((url_key(link), page, name, at, len(member)))
                    at += len(member)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()))],
                                                 names=["key", "page_id", "file", "at", "size"])
        if out:
            out.close()

    return stored(joined.mapInArrow(write, CAPTURES), "captures")


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Write the sorted blocks and their directories; returns the stored list of index files and their key ranges."""
    create_folder(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: list[tuple] = []
        directory, out, at, last = [], None, 0, ""

        def block() -> None:
            nonlocal at
            data = zlib.compress("\n".join(json.dumps(line) for line in lines).encode())
            out.write(data)
            directory.append((lines[0][0], at, len(data)))
            at += len(data)
            lines.clear()

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    name = fresh_file(folder, TaskContext.get().partitionId(), ".idx")
                    system, path = file_system(name)
                    out = system.open_output_stream(path, compression=None)
                lines.append(row)
                last = row[0]
                if len(lines) == BLOCK:
                    block()
        if out:
            if lines:
                block()
            data = zlib.compress(json.dumps(directory).encode())
            out.write(data + struct.pack("<Q", len(data)))
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "first_key": [directory[0][0]], "last_key": [last]})

    ordered = captures.select("key", "page_id", "file", "at", "size").repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    return stored(ordered.mapInArrow(write, "file string, first_key string, last_key string"), "capture-index")


@lru_cache(maxsize=8)
def directory_of(name: str) -> list[tuple[str, int, int]]:
    """First key, place and size of every block of an index file."""
    system, path = file_system(name)
    with system.open_input_file(path) as source:
        size = struct.unpack("<Q", source.read_at(8, source.size() - 8))[0]
        return json.loads(zlib.decompress(source.read_at(size, source.size() - 8 - size)))


def look_up(index: DataFrame, urls: DataFrame, url: str) -> DataFrame:
    """Captures (key, page_id, file, at, size) of the given URLs, each wanted URL key once.

    The driver holds one key range per index file. The blocks of a URL with many captures are read by
    many tasks.
    """
    files = sorted((r.first_key, r.last_key, r.file) for r in index.toLocalIterator())
    firsts = [f[0] for f in files]
    lasts = [f[1] for f in files]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for key in sorted({url_key(u) for u in batch.column(0).to_pylist()}):
                for _, _, name in files[bisect_left(lasts, key):bisect_right(firsts, key)]:
                    directory = directory_of(name)
                    first = bisect_left(directory, key, key=itemgetter(0))
                    last = bisect_right(directory, key, key=itemgetter(0))
                    found += [(name, at, size, key) for _, at, size in directory[max(0, first - 1):last]]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=["file", "at", "size", "key"])

    def captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, path = file_system(row["file"])
                with system.open_input_file(path) as source:
                    lines = [json.loads(x) for x in zlib.decompress(source.read_at(row["size"], row["at"])).decode().split("\n")]
                found = []
                for key in row["keys"]:
                    found += lines[bisect_left(lines, key, key=itemgetter(0)):bisect_right(lines, key, key=itemgetter(0))]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()))],
                                                     names=["key", "page_id", "file", "at", "size"])

    wanted = urls.select(url).distinct().mapInArrow(blocks, "file string, at long, size long, key string")
    # A block has at most BLOCK different keys, so its list of wanted keys is short.
    return wanted.groupBy("file", "at", "size").agg(F.collect_set("key").alias("keys")).mapInArrow(captures, CAPTURES)


RECORDS = "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary"


def read_records(captures: DataFrame) -> DataFrame:
    """Fetch the captures' records from their archives, in the order in which they lie there."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs: list[list[tuple]] = []
            for name, at, size in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if runs and runs[-1][-1][0] == name and runs[-1][-1][1] + runs[-1][-1][2] == at and at + size - runs[-1][0][1] <= FETCH:
                    runs[-1].append((name, at, size))
                else:
                    runs.append([(name, at, size)])
            opened, source = None, None
            for run in runs:
                if opened != run[0][0]:
                    system, path = file_system(run[0][0])
                    opened, source = run[0][0], system.open_input_file(path)
                base = run[0][1]
                data = source.read_at(run[-1][1] + run[-1][2] - base, base)
                rows = [parse_record(data[at - base:at - base + size]) for _, at, size in run]
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_digest", pa.string()),
                        ("payload_bytes", pa.int64()), ("refers_to", pa.int64()), ("payload", pa.binary())])
    captures = stored(captures.select("file", "at", "size"), "wanted-captures")
    # Rows are small but stand for their records: as many tasks as the archives' bytes need.
    tasks = 1 + (captures.agg(F.sum("size")).first()[0] or 0) // SHARE
    ordered = captures.repartitionByRange(tasks, "file", "at").sortWithinPartitions("file", "at")
    return ordered.mapInArrow(read, RECORDS)
