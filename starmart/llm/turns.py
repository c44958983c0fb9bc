"""A trie of conversations by their turns, to see what they share from the beginning on.

A node is a sequence of turns with which conversations start. Conversations are ordered by their turns and dealt into
ranges, so that equal ones can span many tasks. Every task numbers its turns in order and builds a ternary search tree of
them: a node has one link down to the turns that may follow and two to smaller and larger turns in its place. Inserting the
middle conversation first, then the middles of both halves and so on, keeps the tree balanced. A walk from the deepest turns
up adds up the nodes.

Only nodes on the border of two ranges are incomplete. Their parts are merged by the digest of their turns; there
are at most as many as ranges times the turns that neighbours share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import materialize, shuffle_partitions, stored

#: Turns that one task holds.
RANGE = 500_000
COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODES = "first long, depth long, parent long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
#: Of a node on a border: its digest and its parent's, the length of its last text, and the conversations that end there.
PARTS = "node binary, above binary, chars long, part int, ends string"


def in_order(turns: DataFrame, conversation: str, place: str, role: str, text: str) -> DataFrame:
    """(part, id, turns) per conversation, in ranges by turns and id; a turn is a 128-bit code and its text's length."""
    said = [F.coalesce(c, F.lit("")) for c in (role, text)]
    code = F.struct(F.col(place).alias("place"), F.xxhash64(*said).alias("code"), F.xxhash64(*said[::-1]).alias("more"), F.length(said[1]).alias("chars"))
    whole = turns.filter(F.col(conversation).isNotNull()).groupBy(F.col(conversation).cast("long").alias("id")).agg(
        F.array_sort(F.collect_list(F.when(F.col(place).isNotNull(), code))).alias("turns"))
    whole = stored(whole.select("id", F.transform("turns", lambda t: t.dropFields("place")).alias("turns")), "conversations")
    parts = max(shuffle_partitions(turns.sparkSession), (whole.agg(F.sum(F.size("turns"))).first()[0] or 0) // RANGE)
    return materialize(whole.repartitionByRange(parts, "turns", "id").sortWithinPartitions("turns", "id").withColumn("part", F.spark_partition_id()))


def shared_turns(a: list, b: list) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def borders(ordered: DataFrame) -> dict[int, tuple[int, int]]:
    """How many turns the first conversation of each range shares with the one before, and the last with the one after; -1 if there is none."""
    edges = ordered.groupBy("part").agg(F.min("turns").alias("first"), F.max("turns").alias("last")).orderBy("part").collect()
    between = [-1, *(shared_turns(a["last"], b["first"]) for a, b in zip(edges, edges[1:], strict=False)), -1]
    return {edge["part"]: (between[i], between[i + 1]) for i, edge in enumerate(edges)}


class SearchTree:
    """A ternary search tree over sorted sequences of turn numbers. Node 0 is the beginning, before any turn."""

    def __init__(self, sequences: list[list[int]]):
        self.turn, self.down, self.low, self.high, self.parent, self.depth = [-1], [0], [0], [0], [0], [0]
        self.end = [0] * len(sequences)
        todo = [(0, len(sequences))]
        while todo:
            begin, end = todo.pop()
            if begin < end:
                middle = (begin + end) // 2
                self.end[middle] = self.insert(sequences[middle])
                todo += [(begin, middle), (middle + 1, end)]

    def insert(self, sequence: list[int]) -> int:
        node = 0
        for turn in sequence:
            links, at = self.down, node
            while links[at] and self.turn[links[at]] != turn:
                at = links[at]
                links = self.low if turn < self.turn[at] else self.high
            if not links[at]:
                links[at] = len(self.turn)
                for column, value in ((self.turn, turn), (self.down, 0), (self.low, 0), (self.high, 0), (self.parent, node), (self.depth, self.depth[node] + 1)):
                    column.append(value)
            node = links[at]
        return node

    def path(self, node: int) -> list[int]:
        """The nodes from the beginning to ``node``."""
        found = [node]
        while node:
            node = self.parent[node]
            found.append(node)
        return found[::-1]


def nodes_of(part: int, ids: np.ndarray, sizes: np.ndarray, codes: np.ndarray, chars: np.ndarray, before: int, after: int) -> pa.Table:
    """All nodes of one range; those with up to ``before`` or ``after`` turns at its borders as parts."""
    _, at, number = np.unique(codes, return_index=True, return_inverse=True)
    whole = np.split(number, np.cumsum(sizes)[:-1])
    new = [i for i in range(len(ids)) if not i or not np.array_equal(whole[i], whole[i - 1])]
    tree = SearchTree([whole[i].tolist() for i in new])
    parent, depth = np.array(tree.parent), np.array(tree.depth)
    length = np.r_[0, chars[at][tree.turn[1:]]] if len(depth) > 1 else np.zeros(1, np.int64)

    paths = [(tree.path(tree.end[0]), before), (tree.path(tree.end[-1]), after)]
    shared = sorted({node for path, turns in paths for node in path[:turns + 1]})
    partial = np.zeros(len(depth), bool)
    partial[shared] = True

    members, first = np.zeros(len(depth), np.int64), np.full(len(depth), ids.max())
    ends = dict(zip(tree.end, np.split(ids, new[1:]), strict=True))
    for node, some in ends.items():
        members[node], first[node] = len(some), some[0]
    children, leaves, saved = (np.zeros(len(depth), np.int64) for _ in range(3))
    by_depth = np.argsort(depth, kind="stable")
    for level in np.split(by_depth, np.searchsorted(depth[by_depth], np.arange(1, depth.max() + 1)))[::-1]:
        done = level[~partial[level]]
        leaves[done] += children[done] == 0
        saved[done] += (members[done] - 1) * length[done]
        level, done = level[level > 0], done[done > 0]
        np.add.at(members, parent[level], members[level])
        np.minimum.at(first, parent[level], first[level])
        for sums, own in ((children, 1), (leaves, leaves[done]), (saved, saved[done])):
            np.add.at(sums, parent[done], own)

    listed = {node: ",".join(map(str, some.tolist())) for node, some in ends.items()}
    name = {}
    for path, turns in paths:
        digest = hashlib.sha256()
        for node in path[:turns + 1]:
            digest.update(codes[at[tree.turn[node]]].tobytes() if node else b"")
            name[node] = digest.digest()
    nodes = range(len(depth))
    return pa.table({
        "first": first, "depth": depth, "parent": pa.array(first[parent], mask=(depth == 0) | partial[parent]),
        "n_convs": members, "n_children": children, "n_leaves": leaves, "saved_tokens": saved,
        "ends_sha256": [None if partial[i] else hashlib.sha256(listed.get(i, "").encode()).hexdigest() for i in nodes],
        "node": pa.array([name.get(i) for i in nodes], pa.binary()), "above": pa.array([name.get(parent[i]) if i else None for i in nodes], pa.binary()),
        "chars": length, "part": pa.array([part] * len(depth), pa.int32()), "ends": pa.array([listed.get(i) if partial[i] else None for i in nodes], pa.string())})


def merged(parts: DataFrame) -> DataFrame:
    """The nodes on borders, each from all its parts."""
    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add up the parts, which come in order of their ranges; the ids of the conversations that end at a node go through its checksum one range at a time."""
        now, digest = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if now and row["node"] == now["node"]:
                    now |= {c: now[c] + row[c] for c in COUNTS} | {"first": min(now["first"], row["first"])}
                else:
                    if now:
                        yield pa.RecordBatch.from_pylist([now | {"ends_sha256": digest.hexdigest()}], batch.schema)
                    now, digest, some = row | {"ends": None}, hashlib.sha256(), False
                if row["ends"] is not None:
                    digest.update((("," if some else "") + row["ends"]).encode())
                    some = True
        if now:
            yield pa.RecordBatch.from_pylist([now | {"ends_sha256": digest.hexdigest()}], batch.schema)

    def upward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add what stands below each node, the deepest first."""
        below: dict = {}
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                children, leaves, saved = below.pop(row["node"], (0, 0, 0))
                row["n_children"] += children
                row["n_leaves"] += leaves + (row["n_children"] == 0)
                row["saved_tokens"] += saved + (row["n_convs"] - 1) * row["chars"]
                if row["above"]:
                    beside = below.get(row["above"], (0, 0, 0))
                    below[row["above"]] = (beside[0] + 1, beside[1] + row["n_leaves"], beside[2] + row["saved_tokens"])
            yield pa.RecordBatch.from_pylist(rows, batch.schema)

    schema = parts.schema
    by_node = parts.repartition("node").sortWithinPartitions("node", "part").mapInArrow(together, schema)
    return by_node.coalesce(1).sortWithinPartitions(F.desc("depth")).mapInArrow(upward, schema)


def prefix_trie(turns: DataFrame, conversation: str, place: str, role: str, text: str) -> DataFrame:
    """One row per node of the trie of all conversations, the beginning before any turn included.

    ``turns`` has a row per turn. Conversations are integers; their turns are ordered by ``place``, then, if places repeat, by what is said.
    A conversation also counts if it only has rows without a place, which are no turns. Rows without a conversation are left out; a null role or text
    is empty. The codes of one conversation's turns, 24 bytes each, are handled together, its texts are not.

    Returns the smallest conversation that starts with the node's turns (``first``), their number (``depth``), the parent's ``first``
    (``parent``), and of the node: ``n_convs`` that start with it, ``n_children``, ``n_leaves`` below (or itself), ``saved_tokens``, the characters
    that storing each shared turn once saves in it and below, and ``ends_sha256``, the checksum of the conversations that end there, in order.
    """
    ordered = in_order(turns, conversation, place, role, text)
    shared = borders(ordered)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [batch for batch in batches if batch.num_rows]
        if batches:
            table = pa.Table.from_batches(batches)
            part, lists = table.column("part")[0].as_py(), table.column("turns").combine_chunks()
            said = lists.flatten()
            codes = np.stack([said.field(c).to_numpy() for c in ("code", "more")], axis=1).copy().view([("code", np.int64), ("more", np.int64)]).reshape(-1)
            found = nodes_of(part, table.column("id").to_numpy(), lists.value_lengths().to_numpy(), codes, said.field("chars").to_numpy().astype(np.int64), *shared[part])
            yield from found.to_batches(10_000)

    found = stored(ordered.select("id", "turns", "part").mapInArrow(build, f"{NODES}, {PARTS}"), "trie-nodes")
    names = [c.split()[0] for c in NODES.split(", ")]
    border = stored(merged(found.filter("node IS NOT NULL")), "border-nodes")
    # At most one row for each range and each turn that neighbouring ranges share.
    above = F.broadcast(border.select(F.col("node").alias("above"), F.col("first").alias("_above")))
    every = found.filter("node IS NULL").unionByName(border).join(above, "above", "left")
    return every.withColumn("parent", F.coalesce("parent", "_above")).select(names)
