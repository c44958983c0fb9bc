"""Packing documents into training sequences by Karmarkar-Karp multiway differencing.

A document's ids are cut into pieces. Pieces that fill a sequence stand alone; the others are dealt to
near-equal windows by differencing: the two partial partitions with the largest imbalances merge so
that the fullest windows of one meet the emptiest of the other, until one partition is left. Where a
window then exceeds the capacity, one window more is tried.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heapreplace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from starmart.llm.tokens import encoder

#: Pieces are balanced once they fill so many sequences.
WINDOWS = 100


def difference(sizes: np.ndarray, windows: int) -> np.ndarray:
    """Window (0 .. windows-1) of every size, the windows' sums being near-equal."""
    if windows < 2 or not len(sizes):
        return np.zeros(len(sizes), dtype=np.int64)
    # A partition holds its windows' sums, ascending; merged ones also how both parts' windows met.
    sums: list[np.ndarray | None] = [np.r_[np.zeros(windows - 1, dtype=np.int64), size] for size in sizes]
    parts: list[tuple[int, int, np.ndarray]] = []
    heap = [(-int(size), i) for i, size in enumerate(sizes)]
    heapify(heap)
    while len(heap) > 1:
        _, a = heappop(heap)
        b = heap[0][1]
        met = sums[a] + sums[b][::-1]
        order = np.argsort(met, kind="stable")
        met = met[order]
        sums[a] = sums[b] = None
        parts.append((a, b, order))
        sums.append(met)
        heapreplace(heap, (int(met[0] - met[-1]), len(sums) - 1))
    window = np.zeros(len(sizes), dtype=np.int64)
    names = {len(sums) - 1: np.arange(windows)}
    for node in range(len(sums) - 1, len(sizes) - 1, -1):
        a, b, order = parts[node - len(sizes)]
        own = np.empty(windows, dtype=np.int64)
        own[order] = names.pop(node)
        names[a], names[b] = own, own[::-1]
    for i in range(len(sizes)):
        window[i] = names[i][-1]
    return window


def balanced_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Fewest near-equal windows found that hold all sizes, none above ``capacity``."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window = difference(sizes, windows)
        if np.bincount(window, weights=sizes, minlength=1).max() <= capacity:
            return window
        windows += 1


def bundles(sizes: list[int], most: int) -> np.ndarray:
    """Number the bundles of neighbouring sizes that hold ``most`` together; larger sizes stand alone."""
    numbers, number, held = [], 0, 0
    for size in sizes:
        if held and held + size > most:
            number, held = number + 1, 0
        numbers.append(number)
        held += size
    return np.array(numbers, dtype=np.int64)


PIECES = T.StructType([
    T.StructField("start", T.LongType()), T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()),
    T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()),
])


def pack_documents(documents: DataFrame, key: str, text: str, tokenizer: str, end: int, capacity: int = 2048,
                   piece: int = 512, together: int = 512) -> DataFrame:
    """Cut all documents into pieces and deal these to sequences of at most ``capacity`` ids.

    Returns a row per piece: the document's key, ``start`` (its ids before the piece), ``length``, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens`` (all its ids, with ``end``), ``sequence_id`` and ``offset``
    in the sequence. ``together`` documents are encoded at a time. Pieces have at most ``piece`` ids and are balanced
    when they fill many sequences, short ones in bundles; larger documents first fill whole sequences. Null and empty texts hold the end id alone.
    """
    schema = T.StructType([documents.schema[key]] + [f for f in PIECES.fields])
    arrow = to_arrow_schema(schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        loose: list[tuple] = []  # key, start, ids, all ids of the document

        def dealt() -> Iterator[tuple]:
            nonlocal sequence
            sizes = [len(p[2]) // 4 for p in loose]
            bundle = bundles(sizes, piece // 8)
            window = balanced_windows(np.bincount(bundle, weights=sizes).astype(np.int64), capacity)[bundle]
            filled = [0] * (int(window.max()) + 1)
            for (name, start, ids, total), w in zip(loose, window.tolist(), strict=True):
                yield name, start, len(ids) // 4, ids, total, sequence + w, filled[w]
                filled[w] += len(ids) // 4
            sequence += len(filled)
            loose.clear()

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

        waiting = 0
        for batch in batches:
            for at in range(0, batch.num_rows, together):
                part, rows = batch.slice(at, together), []
                names = part.column(0).to_pylist()
                for name, ids in zip(names, encoder(tokenizer).encode(part.column(1).to_pylist(), end), strict=True):
                    total = len(ids) // 4
                    whole = total - total % capacity
                    for start in range(0, whole, capacity):
                        rows.append((name, start, capacity, ids[4 * start:4 * (start + capacity)], total, sequence, 0))
                        sequence += 1
                    for start in range(whole, total, piece):
                        loose.append((name, start, ids[4 * start:4 * min(start + piece, total)], total))
                    waiting += total - whole
                    if waiting >= WINDOWS * capacity:
                        rows += dealt()
                        waiting = 0
                if rows:
                    yield table(rows)
        if loose:
            yield table(list(dealt()))

    return documents.select(F.col(key), F.col(text).alias("_text")).mapInArrow(pack, schema)
