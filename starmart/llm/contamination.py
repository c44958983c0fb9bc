"""Benchmark passages in training texts, found with suffix arrays.

Each task builds a suffix array over the words of its shard of documents and looks up every suffix of
the benchmark items by binary search. A window (``window`` consecutive words of an item, or a whole
shorter item) that a document holds is a match; matches that continue each other are joined to the
longest verbatim passages, with their places.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.batches import with_results

#: Lower-cases A-Z and blanks out every ASCII character that is neither letter nor digit.
WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
MATCHES = T.ArrayType(T.StructType([T.StructField("item", T.StringType()), T.StructField("item_start", T.LongType()),
                                    T.StructField("start", T.LongType()), T.StructField("length", T.LongType())]))


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORDS).split()


@dataclass
class Items:
    """Benchmark items as word numbers; number 0 stands for any word that no item has."""

    names: list[str]
    numbers: dict[bytes, int]
    suffixes: np.ndarray  # a row per window: its word numbers, then zeros
    lengths: np.ndarray
    item: np.ndarray
    start: np.ndarray


def index_items(items: list[tuple[str, list[bytes]]], window: int) -> Items:
    numbers: dict[bytes, int] = {}
    rows, item, start = [], [], []
    for i, (_, words) in enumerate(items):
        ids = [numbers.setdefault(w, len(numbers) + 1) for w in words]
        for at in range(max(1, len(ids) - window + 1) if ids else 0):
            rows.append(ids[at:at + window])
            item.append(i)
            start.append(at)
    suffixes = np.zeros((len(rows), window), dtype=np.int64)
    for i, row in enumerate(rows):
        suffixes[i, :len(row)] = row
    return Items([name for name, _ in items], numbers, suffixes, (suffixes > 0).sum(1), np.array(item, dtype=np.int64),
                 np.array(start, dtype=np.int64))


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Places of all suffixes, sorted by their first ``depth`` words or more; doubles the sorted length each turn."""
    rank, step = np.unique(words, return_inverse=True)[1].astype(np.int64), 1
    while step < depth:
        after = np.zeros_like(rank)
        after[:-step] = rank[step:] + 1
        rank = np.unique(rank * (len(rank) + 1) + after, return_inverse=True)[1]
        step *= 2
    return np.argsort(rank, kind="stable")


def search(words: np.ndarray, order: np.ndarray, items: Items) -> tuple[np.ndarray, np.ndarray]:
    """For every item window its first and last + 1 place in the suffix array; equal where it doesn't occur."""
    low, high = np.zeros(len(items.lengths), dtype=np.int64), np.full(len(items.lengths), len(order), dtype=np.int64)
    for depth in range(items.suffixes.shape[1]):
        active = np.flatnonzero((items.lengths > depth) & (low < high))
        if not len(active):
            break
        wanted, bounds = items.suffixes[active, depth], []
        for above in (0, 1):  # binary search for the first suffix whose word here is >= wanted, then > wanted
            a, b = low[active].copy(), high[active].copy()
            while (open_ := a < b).any():
                middle = (a + b) // 2
                less = words[np.minimum(order[np.minimum(middle, len(order) - 1)] + depth, len(words) - 1)] < wanted + above
                a, b = np.where(open_ & less, middle + 1, a), np.where(open_ & ~less, middle, b)
            bounds.append(a)
        low[active], high[active] = bounds
    return low, high


def find_passages(texts: list[str | None], items: Items, window: int) -> tuple[list[int], list[list[tuple]]]:
    """Word count of every text, and its longest passages (item, item_start, start, length) in words."""
    shard, owner, place, counts = [], [], [], []
    least = int(items.lengths.min()) if len(items.lengths) else window
    for i, text in enumerate(texts):
        words = split_words(text)
        counts.append(len(words))
        numbers = np.fromiter((items.numbers.get(w, 0) for w in words), dtype=np.int64, count=len(words))
        # Only runs of known words can hold a window; the zero after a run ends every suffix in it.
        edges = np.flatnonzero(np.diff(np.r_[0, numbers > 0, 0]))
        for a, b in edges.reshape(-1, 2):
            if b - a >= least:
                shard.append(np.r_[numbers[a:b], 0])
                owner.append(np.full(b - a + 1, i))
                place.append(np.arange(a, b + 1))
    passages: list[list[tuple]] = [[] for _ in texts]
    if not shard or not len(items.lengths):
        return counts, passages
    words, owner, place = map(np.concatenate, (shard, owner, place))
    order = suffix_array(words, window)
    low, high = search(words, order, items)
    found = np.repeat(np.arange(len(low)), high - low)
    if not len(found):
        return counts, passages
    at = order[np.arange(len(found)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + np.repeat(low, high - low)]
    text, start, item, item_start, length = owner[at], place[at], items.item[found], items.start[found], items.lengths[found]
    sort = np.lexsort((start, start - item_start, item, text))
    text, start, item, item_start, length = (x[sort] for x in (text, start, item, item_start, length))
    goes_on = ((text[1:] == text[:-1]) & (item[1:] == item[:-1]) & (start[1:] == start[:-1] + 1)
               & (item_start[1:] == item_start[:-1] + 1))
    first = np.flatnonzero(np.r_[True, ~goes_on])
    last = np.r_[first[1:], len(text)] - 1
    for a, b in zip(first.tolist(), last.tolist(), strict=True):
        passages[text[a]].append((items.names[item[a]], int(item_start[a]), int(start[a]), int(start[b] + length[b] - start[a])))
    return counts, passages


def item_blocks(benchmark: DataFrame, key: str, text: str, words: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The benchmark's items in blocks of about ``words`` words, so that what is sent to the tasks is bounded."""
    block, size = [], 0
    for name, content in benchmark.select(F.col(key).cast("string"), F.col(text)).dropna().distinct().toLocalIterator():
        block.append((name, split_words(content)))
        size += len(block[-1][1])
        if size >= words:
            yield block
            block, size = [], 0
    yield block


def match_benchmark(documents: DataFrame, text: str, benchmark: DataFrame, item_key: str, item_text: str,
                    window: int = 13, keep: list[str] | None = None, block_words: int = 1_000_000) -> DataFrame:
    """Add ``n_words``, ``n_hit`` (words inside a match) and ``matches`` (the passages) to every document.

    The benchmark is a query set: it goes to the tasks block by block, each block meeting all
    documents. Items without key or words match nothing; a null text has no words.
    """
    found = documents.select(*(documents.columns if keep is None else dict.fromkeys([*keep, text])),
                             F.array().cast(MATCHES).alias("matches"))
    results = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("matches", MATCHES)])
    for block in item_blocks(benchmark, item_key, item_text, block_words):
        items = documents.sparkSession.sparkContext.broadcast(index_items(block, window))

        def compute(texts: list, earlier: list, items=items) -> list:
            counts, passages = [], []
            for at in range(0, len(texts), 2000):
                n, new = find_passages(texts[at:at + 2000], items.value, window)
                counts += n
                passages += new
            fields = MATCHES.elementType.names
            return [counts, [old + [dict(zip(fields, p)) for p in new] for old, new in zip(earlier, passages)]]

        found = with_results(found, [text, "matches"], results, compute)
    # Words covered by at least one passage: passages in order of their start, each adding what lies past the furthest end.
    spans = F.array_sort(F.transform("matches", lambda m: F.struct(m["start"].alias("a"), (m["start"] + m["length"]).alias("b"))))
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    covered = F.aggregate(spans, start, lambda s, m: F.struct(
        F.greatest(s["end"], m["b"]).alias("end"),
        (s["n"] + F.greatest(F.lit(0).cast("long"), m["b"] - F.greatest(s["end"], m["a"]))).alias("n")), lambda s: s["n"])
    found = found.withColumn("n_hit", covered)
    return found if keep is None or text in keep else found.drop(text)


def is_contaminated() -> Column:
    """At least one word in twenty lies in a benchmark passage."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
