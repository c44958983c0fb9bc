"""Near-duplicate texts by SimHash fingerprints and a Gray-order hierarchical index.

Texts whose 64-bit fingerprints differ in at most ``distance`` bits are linked. Two such
fingerprints agree on all but ``distance`` of eight bytes, so the index keeps one section for every
choice of bytes that may differ. A section's top nodes are groups of fingerprints that share the
other bytes; each holds at most 2^(8 * distance) fingerprints whatever the corpus, so no group can
outgrow a task. Within a node, fingerprints stand in Gray order, where neighbours share most bits,
and runs of them share a masked bit pattern as an inner node. A search compares whole nodes by
their patterns and drops a pair of nodes as soon as the differences seen so far exceed the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.batches import whole_groups, with_results
from starmart.operators.components import connected_components
from starmart.session import stored

FANOUT = 8


def fingerprint(text: str | None, words: int, seed: int = 42) -> int:
    """Signed 64-bit SimHash over the shingles of ``words`` words; 0 for a text without words."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(tokens) - words + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in spans], dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, 65536):
        ones += np.unpackbits(hashes[at:at + 65536].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n).view(">i8")[0])


def with_fingerprints(documents: DataFrame, text: str, words: int = 3, keep: list[str] | None = None) -> DataFrame:
    """Add ``fingerprint`` (long) of the whole text; null counts as a text without words."""
    return with_results(documents, [text], T.StructType([T.StructField("fingerprint", T.LongType())]),
                        lambda texts: [[fingerprint(t, words) for t in texts]], keep)


def gray_rank(code: Column) -> Column:
    """The place of a 64-bit code in the reflected Gray sequence."""
    return reduce(lambda x, shift: x.bitwiseXOR(F.shiftrightunsigned(x, shift)), (1, 2, 4, 8, 16, 32), code)


def close_pairs(codes: np.ndarray, starts: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs of the same group that differ in at most ``distance`` bits.

    ``codes`` (uint64) stand in Gray order within each group; ``starts`` are the groups' first rows.
    """
    group = np.zeros(len(codes), dtype=np.int64)
    group[starts[1:]] = 1
    group = group.cumsum()
    ones, anyone = codes, codes
    levels = []
    while len(ones) > len(starts):
        first = np.searchsorted(group, np.arange(len(starts)))
        place = (np.arange(len(group)) - first[group]) // FANOUT
        edge = np.flatnonzero(np.r_[True, (group[1:] != group[:-1]) | (place[1:] != place[:-1])])
        levels.append((ones, anyone, edge, np.diff(np.r_[edge, len(group)])))
        ones, anyone, group = np.bitwise_and.reduceat(ones, edge), np.bitwise_or.reduceat(anyone, edge), group[edge]
    a = b = np.arange(len(starts))
    for ones, anyone, edge, size in reversed(levels):
        pairs = size[a] * size[b]
        origin = np.repeat(np.arange(len(a)), pairs)
        within = np.arange(len(origin)) - np.repeat(np.cumsum(pairs) - pairs, pairs)
        a, b = edge[a][origin] + within // size[b][origin], edge[b][origin] + within % size[b][origin]
        fixed = ~((ones[a] ^ anyone[a]) | (ones[b] ^ anyone[b]))
        near = (a <= b) & (np.bitwise_count((ones[a] ^ ones[b]) & fixed) <= distance)
        a, b = a[near], b[near]
    return a[a < b], b[a < b]


def linked_fingerprints(codes: DataFrame, distance: int = 2) -> DataFrame:
    """Pairs (a, b) of fingerprints that differ in at most ``distance`` bits; ``codes`` holds each one once."""
    masks = [sum(255 << 8 * i for i in range(8) if i not in free) for free in combinations(range(8), distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    code = F.col("fingerprint")
    sections = [F.struct(F.lit(i).alias("section"), code.bitwiseAND(F.lit(m)).alias("shared")) for i, m in enumerate(signed)]
    nodes = (codes.select("fingerprint", gray_rank(code).alias("rank"), F.inline(F.array(*sections)))
             .repartition("section", "shared").sortWithinPartitions("section", "shared", "rank"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["section", "shared"]):
            codes, part, shared = (table.column(c).to_numpy() for c in ("fingerprint", "section", "shared"))
            same = (part[1:] == part[:-1]) & (shared[1:] == shared[:-1])
            after, grouped = np.r_[False, same], np.r_[False, same] | np.r_[same, False]
            if grouped.any():
                found = codes[grouped]
                a, b = close_pairs(found.view(np.uint64), np.flatnonzero(~after[grouped]), distance)
                yield pa.RecordBatch.from_arrays([pa.array(found[a]), pa.array(found[b])], names=["a", "b"])

    return nodes.mapInArrow(search, "a long, b long").distinct()


def near_duplicates(documents: DataFrame, key: str, text: str, words: int = 3, distance: int = 2) -> DataFrame:
    """One row (key, fingerprint, component_id) per document: the smallest key reachable over links, itself included.

    Equal fingerprints are searched once, however many documents share them. Keys are integers. Rows
    that repeat a key are judged each by its own text; a row without a key is searched like any
    other, but never names a component.
    """
    prints = stored(with_fingerprints(documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("_text")),
                                      "_text", words, ["id"]), "fingerprints")
    classes = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("least")), "distinct-fingerprints")
    groups = connected_components(linked_fingerprints(classes.select("fingerprint"), distance), "a", "b")
    members = classes.join(groups, classes.fingerprint == groups.node, "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("root"))
    first = members.groupBy("root").agg(F.min("least").alias("component_id"))
    named = stored(members.join(first, "root").select("fingerprint", "component_id"), "fingerprint-components")
    return prints.join(named, "fingerprint").select(F.col("id").alias(key), "fingerprint", "component_id")
