"""Token-id files: one Zstandard frame per document, and a seek table to find it.

Layout of a file: a frame with the ids of each document (little-endian unsigned 32-bit), a skippable
frame with the documents' keys (little-endian signed 64-bit, compressed), and the seek table of the
public seekable format: per frame its compressed size, its size and the low half of the XXH64 of its
content. Any Zstandard tool can decompress the file; a reader that wants a few documents fetches the
tables and those documents' frames only.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.store import create_folder, file_system, fresh_file
from starmart.llm.tokens import encoder
from starmart.session import stored

SKIPPABLE, KEYS_FRAME, SEEKABLE = 0x184D2A5E, 0x184D2A50, 0x8F92EAB1
NO_KEY = -(2 ** 63)


class TokenFileWriter:
    def __init__(self, out):
        self.out, self.keys, self.entries = out, [], []
        self.compressor = zstandard.ZstdCompressor(level=3, write_content_size=True)

    def add(self, key: int | None, ids: bytes) -> None:
        frame = self.compressor.compress(ids)
        self.out.write(frame)
        self.keys.append(NO_KEY if key is None else key)
        self.entries.append((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))

    def close(self) -> None:
        keys = self.compressor.compress(np.array(self.keys, dtype="<i8").tobytes())
        self.out.write(struct.pack("<II", KEYS_FRAME, len(keys)) + keys)
        table = np.array([*self.entries, (len(keys) + 8, 0, 0)], dtype="<u4").tobytes()
        footer = struct.pack("<IBI", len(self.entries) + 1, 0x80, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table) + len(footer)) + table + footer)
        self.out.close()


class TokenFile:
    """Random access to one file; ``source`` is opened for reading at any place."""

    def __init__(self, source):
        self.source, size = source, source.size()
        frames, _, magic = struct.unpack("<IBI", source.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError("not a token file: its seek table is missing")
        table = source.read_at(12 * frames, size - 9 - 12 * frames)
        self.table = np.frombuffer(table, dtype="<u4").reshape(-1, 3).astype(np.int64)
        self.offsets = np.concatenate([[0], np.cumsum(self.table[:, 0])])
        packed = source.read_at(int(self.table[-1, 0]) - 8, int(self.offsets[-2]) + 8)
        self.keys = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), dtype="<i8")
        self.starts = np.concatenate([[0], np.cumsum(self.table[:-1, 1] // 4)])

    def read(self, first: int, last: int) -> Iterator[bytes]:
        """Ids of the documents ``first`` to ``last`` - 1, fetched at once; raises ValueError on a damaged frame."""
        base, decompressor = int(self.offsets[first]), zstandard.ZstdDecompressor()
        data = self.source.read_at(int(self.offsets[last]) - base, base)
        for at, size, (_, length, checksum) in zip(self.offsets[first:last] - base, self.table[first:last, 0],
                                                   self.table[first:last], strict=True):
            ids = decompressor.decompress(data[at:at + size], max_output_size=int(length)) if length else b""
            if len(ids) != length or xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != checksum:
                raise ValueError(f"damaged frame at byte {base + at}")
            yield ids


def write_tokens(documents: DataFrame, key: str, text: str, tokenizer: str, end: int, folder: str) -> DataFrame:
    """Write the ids of all documents to files in ascending order of the integer key; null keys come first.

    Returns the list of files, in order: file, part, first_key, last_key, documents, start (ids in the
    files before it). Documents that share a key are ordered by text. A null text is empty; every
    document ends with the id ``end``.
    """
    create_folder(folder)
    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, ids = None, 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                if writer is None:
                    name = fresh_file(folder, number := TaskContext.get().partitionId(), ".ids.zst")
                    system, path = file_system(name)
                    writer = TokenFileWriter(system.open_output_stream(path, compression=None))
                for k, found in zip(part.column(0).to_pylist(), encoder(tokenizer).encode(part.column(1).to_pylist(), end), strict=True):
                    writer.add(k, found)
                    ids += len(found) // 4
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "part": [number], "first_key": [writer.keys[0]], "last_key": [writer.keys[-1]],
                                              "documents": [len(writer.keys)], "ids": [ids]})

    files = (rows.repartitionByRange("key", F.xxhash64("text")).sortWithinPartitions("key", "text")
             .mapInArrow(write, "file string, part long, first_key long, last_key long, documents long, ids long"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return stored(files, "token-files").withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0))).drop("ids")


def read_tokens(files: DataFrame, keys: Sequence[int] | None = None) -> DataFrame:
    """Read (key, start, ids) back: all documents, or those with the given keys.

    ``start`` counts the ids of all documents before. Only the files whose key range holds a wanted
    key are opened, and of these only the wanted frames are fetched and decompressed.
    """
    wanted = None if keys is None else np.unique(np.array(keys, dtype=np.int64))
    if wanted is not None:
        files = files.filter(F.exists(F.lit(wanted.tolist()).cast("array<long>"), lambda k: k.between(F.col("first_key"), F.col("last_key"))))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, path = file_system(row["file"])
                with system.open_input_file(path) as source:
                    file = TokenFile(source)
                    chosen = np.arange(len(file.keys)) if wanted is None else np.flatnonzero(np.isin(file.keys, wanted))
                    runs = np.split(chosen, np.flatnonzero(np.diff(chosen) != 1) + 1) if len(chosen) else []
                    for run in (run[i:i + 256] for run in runs for i in range(0, len(run), 256)):
                        names = [None if k == NO_KEY else k for k in file.keys[run].tolist()]
                        yield pa.RecordBatch.from_arrays([
                            pa.array(names, pa.int64()), pa.array(file.starts[run] + row["start"]),
                            pa.array(list(file.read(int(run[0]), int(run[-1]) + 1)), pa.binary())], names=["key", "start", "ids"])

    # A row is small but stands for a whole file: one task each, whatever adaptive execution makes of their size.
    return files.repartition(max(1, files.count()), "file").mapInArrow(read, "key long, start long, ids binary")
