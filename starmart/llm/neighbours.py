"""Near-duplicate vectors by locality-sensitive hashing.

Random hyperplanes deal the vectors into buckets, in several independent tables. Two vectors fall on the
same side of a hyperplane with a probability that depends on their angle only, so the number of tables
follows from the size of the input and the share of pairs at the threshold that may be missed, whatever
the other vectors are. In each bucket all vectors are compared, large buckets in blocks. Vectors linked
that way form groups, and the links within each group are counted exactly, in blocks too.

Equal vectors are one node with a weight, however many they are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import whole_groups
from starmart.operators.components import connected_components
from starmart.session import stored

#: Vectors in a usual bucket, and in a block of a bucket or group.
BUCKET, BLOCK = 512, 1024


def units(column: pa.Array) -> np.ndarray:
    """Vectors of a list column as rows of length one, in double precision."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def plan_tables(n: int, threshold: float, missed: float) -> tuple[int, int]:
    """Hyperplanes a table and tables, so that of the pairs at ``threshold`` at most a share ``missed`` never meet.

    Up to ``BUCKET`` vectors are one bucket, where nothing is missed.
    """
    planes = max(0, math.ceil(math.log2(max(n, 1) / BUCKET)))
    meet = (1 - math.acos(threshold) / math.pi) ** planes
    return planes, 1 if meet == 1 else math.ceil(math.log(missed) / math.log1p(-meet))


def buckets(vectors: np.ndarray, planes: int, tables: int) -> np.ndarray:
    """The bucket of every vector in each table, a column a table."""
    normals = np.random.default_rng(0).normal(size=(vectors.shape[1], tables * planes))
    sides = (vectors @ normals > 0).reshape(len(vectors), tables, planes)
    return sides @ (1 << np.arange(planes)) + (np.arange(tables) << planes)


def in_buckets(nodes: DataFrame, planes: int, tables: int) -> DataFrame:
    """A row (group, id, n, vector) for each node and table."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                for column in buckets(units(batch.column(2)), planes, tables).astype(np.int64).T:
                    yield pa.RecordBatch.from_arrays([pa.array(column), *batch.columns], names=["group", "id", "n", "vector"])

    return nodes.select("id", "n", "vector").mapInArrow(deal, "group long, id long, n long, vector array<float>")


def paired_blocks(members: DataFrame) -> DataFrame:
    """Deal each group of ``members`` (group, id, n, vector) into blocks, and every two of its blocks to one place."""
    large = members.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).filter("blocks > 1")
    blocks = F.coalesce("blocks", F.lit(1))
    return (members.join(large, "group", "left").withColumn("own", F.pmod(F.xxhash64("id"), blocks).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .select("group", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "own", "id", "n", "vector")
            .repartition("group", "a", "b").sortWithinPartitions("group", "a", "b"))


def compared(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[tuple[np.ndarray, ...]]:
    """For every two blocks: ids and weights of the left and the right one, and which of their vectors are linked.

    A block paired with itself is both; each of its vectors is linked with itself.
    """
    for table in whole_groups(batches, ["group", "a", "b"]):
        keys = np.stack([table.column(c).to_numpy() for c in ("group", "a", "b")], axis=1)
        edges = np.r_[0, np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, len(keys)]
        own, ids, n = (table.column(c).to_numpy() for c in ("own", "id", "n"))
        vectors = units(table.column("vector").combine_chunks())
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            a, b = keys[start, 1:]
            left, right = start + np.flatnonzero(own[start:end] == a), start + np.flatnonzero(own[start:end] == b)
            linked = vectors[left] @ vectors[right].T >= threshold
            if a == b:
                np.fill_diagonal(linked, True)
            yield ids[left], n[left], ids[right], n[right], linked


def spanning_links(left: np.ndarray, right: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Few pairs that connect the same vectors as all links between two blocks: each with the first of its component."""
    rows, columns = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
    left, right, linked = left[rows], right[columns], linked[np.ix_(rows, columns)]
    first, before = np.arange(len(left)), None
    while len(left) and not np.array_equal(first, before):
        before = first
        across = np.where(linked, first[:, None], len(left)).min(axis=0)
        first = np.where(linked, across, len(left)).min(axis=1)
        first = first[first]
    if not len(left):
        return left, right
    one, other = left[np.r_[first, across]], np.r_[left, right]
    return one[one != other], other[one != other]


def find_links(nodes: DataFrame, threshold: float, planes: int, tables: int) -> DataFrame:
    """Pairs (id, other) that connect all vectors linked within a bucket."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for left, _, right, _, linked in compared(batches, threshold):
            one, other = spanning_links(left, right, linked)
            if len(one):
                yield pa.RecordBatch.from_arrays([pa.array(one), pa.array(other)], names=["id", "other"])

    return paired_blocks(in_buckets(nodes, planes, tables)).mapInArrow(link, "id long, other long")


def count_links(members: DataFrame, threshold: float) -> DataFrame:
    """Exact number of links of every vector within its group (group, id, n, vector): (id, links)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, links = [], []

        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(ids)), pa.array(np.concatenate(links))], names=["id", "links"])

        for left, n_left, right, n_right, linked in compared(batches, threshold):
            if np.array_equal(left, right):
                ids.append(left)
                links.append(linked @ n_right - 1)
            else:
                ids += [left, right]
                links += [linked @ n_right, n_left @ linked]
            if len(ids) > 1000:
                yield table()
                ids, links = [], []
        if ids:
            yield table()

    return paired_blocks(members).mapInArrow(count, "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))


def near_duplicate_vectors(vectors: DataFrame, key: str, vector: str, threshold: float = 0.9, missed: float = 0.001) -> DataFrame:
    """One row per vector: the key, ``n_links`` (others with a cosine of ``threshold`` or more) and ``component_id``.

    ``component_id`` is the smallest key reachable over links. Vectors that are null, zero, hold null or
    non-finite numbers, or have another length than most link with nothing. Keys are integers; rows
    that repeat a key are vectors of their own. A link is overlooked only if its two vectors share no bucket, which
    at the threshold has a probability of ``missed`` at most and less above it, and no other links connect them.
    """
    rows = vectors.select(F.col(key).cast("long").alias("key"), F.col(vector).cast("array<float>").alias("vector"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) | ~F.exists("vector", lambda x: x != 0)
    usable = F.coalesce(F.col("key").isNotNull() & ~bad, F.lit(False))
    length = rows.filter(usable).groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    usable = usable & (F.size("vector") == F.lit(length.length if length else 0))
    nodes = stored(rows.filter(usable).groupBy("vector").agg(F.min("key").alias("id"), F.count("*").alias("n")), "vectors")
    if not length:
        return rows.select(F.col("key").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"))
    groups = connected_components(find_links(nodes, threshold, *plan_tables(nodes.count(), threshold, missed)), "id", "other")
    members = nodes.join(groups, nodes.id == groups.node).select(F.col("component").alias("group"), "id", "n", "vector")
    counted = stored(nodes.join(groups, nodes.id == groups.node, "left").join(count_links(members, threshold), "id", "left")
                     .select("vector", F.coalesce("component", "id").alias("component_id"), F.coalesce("links", F.col("n") - 1).alias("links")), "vector-groups")
    linked = rows.filter(usable).join(counted, "vector").select("key", "links", "component_id")
    alone = rows.filter(~usable).select("key", F.lit(0).cast("long").alias("links"), F.col("key").alias("component_id"))
    return linked.union(alone).toDF(key, "n_links", "component_id")
