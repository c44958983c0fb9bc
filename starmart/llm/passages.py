"""Removing passages that an earlier text already has, found with difference-cover anchors.

A passage is ``window`` consecutive words. Instead of every passage, only stretches of ``window - PERIOD + 1``
words are hashed that start at word numbers which, modulo ``PERIOD``, lie in ``COVER``. Any distance between
two places is a difference of two members of the cover, so two equal passages always share a stretch at the
same distance from their starts: an anchor. Anchors that occur once are dropped. Those that repeat extend to
the whole passages around them, and these are compared by 128-bit digests.

Texts are kept in compressed blocks of some megabytes. A block asks about all its anchors at once: it sends the
different ones, sorted, to the task that handles their range of hashes, and gets one bit back for each. Passages are
judged in the same way. A passage that stands in very many texts is therefore sent once per block, and no task
gathers its places.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import shuffle_partitions, stored

PERIOD = 13
#: Every distance modulo 13 is a difference of two of these numbers.
COVER = (0, 1, 3, 9)
#: Odd multipliers of the two polynomial hashes modulo 2^64, and of the step that mixes their bits.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
MIXER = np.uint64(0xBF58476D1CE4E5B9)
#: Texts in a block, and texts whose anchors one task compares at a time, in bytes.
BLOCK, RANGE = 4 << 20, 32 << 20
#: Bytes of text that are hashed together.
CHUNK = 1 << 20
LAST = np.iinfo(np.int64).max


@lru_cache(4)
def powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of ``base`` and of its inverse, modulo 2^64."""
    return tuple(np.r_[np.uint64(1), np.full(size - 1, x, np.uint64)].cumprod(dtype=np.uint64) for x in (base, pow(base, -1, 1 << 64)))


class Words:
    """The words of some texts, one after the other."""

    def __init__(self, texts: list[bytes]):
        joined = [b" ".join(text.split()) for text in texts]
        self.counts = np.array([text.count(b" ") + 1 if text else 0 for text in joined])
        self.bytes = np.frombuffer(b" ".join(text for text in joined if text), np.uint8)
        gaps = np.flatnonzero(self.bytes == 32)
        some = bool(len(self.bytes))
        self.starts, self.ends = np.r_[[0] * some, gaps + 1].astype(np.int64), np.r_[gaps, [len(self.bytes)] * some].astype(np.int64)
        self.text = np.repeat(np.arange(len(texts)), self.counts)
        self.first = np.cumsum(self.counts) - self.counts
        self.number = np.arange(len(self.text)) - self.first[self.text]
        self.left = self.counts[self.text] - self.number

    def digests(self, at: np.ndarray, length: int, base: int) -> np.ndarray:
        """A hash of the ``length`` words from each word of ``at`` on."""
        up, down = powers(base, 1 << max(20, int(len(self.bytes)).bit_length()))
        sums = np.r_[np.uint64(0), np.cumsum((self.bytes + np.uint64(1)) * up[:len(self.bytes)])]
        first = self.starts[at]
        code = (sums[self.ends[at + length - 1]] - sums[first]) * down[first]
        code = (code ^ code >> np.uint64(32)) * MIXER
        return code ^ code >> np.uint64(29)


def chunks(texts: list[bytes]) -> Iterator[Words]:
    """The texts in order, some at a time."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size > CHUNK:
            yield Words(held)
            held, size = [], 0
    if held:
        yield Words(held)


def packed(documents: DataFrame, key: str, text: str) -> DataFrame:
    """Texts in compressed blocks: (block, size, texts)."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, options = [], 0, pa.ipc.IpcWriteOptions(compression="zstd")

        def block() -> pa.RecordBatch:
            table, sink = pa.Table.from_batches(held), pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
                writer.write_table(table)
            return pa.RecordBatch.from_arrays([pa.array([size]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["size", "texts"])

        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy())
            at = 0
            while at < batch.num_rows:
                before = sizes[at - 1] if at else 0
                to = min(batch.num_rows, int(np.searchsorted(sizes, before + BLOCK - size)) + 1)
                held.append(batch.slice(at, to - at))
                size, at = size + int(sizes[to - 1] - before), to
                if size >= BLOCK:
                    yield block()
                    held, size = [], 0
        if held:
            yield block()

    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(pack, "size long, texts binary").select(F.monotonically_increasing_id().alias("block"), "size", "texts")


def unpacked(texts: bytes) -> tuple[np.ndarray, list[bytes]]:
    table = pa.ipc.open_stream(texts).read_all()
    return table.column("key").fill_null(LAST).to_numpy(), [text or b"" for text in table.column("text").to_pylist()]


def cuts(codes: np.ndarray, ranges: int) -> np.ndarray:
    """Where each of ``ranges`` equal ranges of hashes begins in sorted ``codes``, and their end."""
    place = (codes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
    return np.searchsorted(place, np.arange(ranges + 1, dtype=np.uint64))


def asked(block: int, codes: np.ndarray, more: list[np.ndarray], ranges: int) -> pa.RecordBatch:
    """One row for every range of hashes in which the block has some: the range, the block, and its part of all arrays."""
    edges = cuts(codes, ranges)
    filled = np.flatnonzero(np.diff(edges))
    data = [b"".join(x[edges[r]:edges[r + 1]].tobytes() for x in (codes, *more)) for r in filled]
    return pa.RecordBatch.from_arrays([pa.array(filled), pa.array([block] * len(filled), pa.int64()), pa.array(data, pa.binary())], names=["range", "block", "asked"])


def answers(questions: DataFrame, judge: Callable[[list[np.ndarray]], np.ndarray]) -> DataFrame:
    """For each block, its ranges with one bit for everything asked there; ``judge`` takes the columns of all questions of one range."""
    def answer(table: pa.Table) -> pa.Table:
        data = [np.frombuffer(x, np.uint64) for x in table.column("asked").to_pylist()]
        width = table.column("width")[0].as_py()
        sizes = np.array([len(x) // width for x in data])
        columns = [np.concatenate([x[i * n:(i + 1) * n] for x, n in zip(data, sizes, strict=True)]) for i in range(width)]
        bits = np.split(judge(columns), np.cumsum(sizes)[:-1])
        return pa.table({"range": table.column("range"), "block": table.column("block"), "bits": [np.packbits(b).tobytes() for b in bits]})

    found = questions.groupBy("range").applyInArrow(answer, "range long, block long, bits binary")
    return found.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("range", "bits"))).alias("bits"))


def read_bits(bits: list[dict], codes: np.ndarray, ranges: int) -> np.ndarray:
    """The answers for a block's sorted ``codes``."""
    sizes = np.diff(cuts(codes, ranges))
    found = [np.unpackbits(np.frombuffer(x["bits"], np.uint8), count=sizes[x["range"]]) for x in bits or []]
    return np.concatenate([np.zeros(0, np.uint8), *found]).astype(bool)


def anchors(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different anchors of a block, sorted; the one at each anchor place; and how often each occurs."""
    codes = []
    for words in chunks(texts):
        at = np.flatnonzero(np.isin(words.number % PERIOD, COVER) & (words.left >= length))
        codes.append(words.digests(at, length, BASES[0]))
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *codes]), return_inverse=True, return_counts=True)


class Passages:
    """The passages of a block around its repeated anchors, sorted by their digests."""

    def __init__(self, keys: np.ndarray, texts: list[bytes], bits: list[dict], ranges: int, window: int):
        length = window - PERIOD + 1
        codes, which, times = anchors(texts, length)
        repeated = (read_bits(bits, codes, ranges) | (times > 1))[which]
        found, done, words_before, texts_before = [], 0, 0, 0
        for words in chunks(texts):
            at = np.flatnonzero(np.isin(words.number % PERIOD, COVER) & (words.left >= length))
            at, done = at[repeated[done:done + len(at)]], done + len(at)
            near = np.zeros(len(words.text) + 1, np.int64)
            np.add.at(near, np.maximum(at - PERIOD + 1, words.first[words.text[at]]), 1)
            np.add.at(near, at + 1, -1)
            starts = np.flatnonzero((near[:-1].cumsum() > 0) & (words.left >= window))
            found.append([starts + words_before, words.text[starts] + texts_before, *(words.digests(starts, window, base) for base in BASES)])
            words_before, texts_before = words_before + len(words.text), texts_before + len(words.counts)
        start, text, *digest = map(np.concatenate, zip(*found, strict=True))
        order = np.lexsort((start, keys[text], *digest[::-1]))
        self.start, self.text, self.key = start[order], text[order], keys[text[order]]
        self.digest = [x[order] for x in digest]
        self.new = np.r_[True, np.any([x[1:] != x[:-1] for x in self.digest], axis=0)][:len(order)]


def anchor_questions(blocks: DataFrame, length: int, ranges: int) -> DataFrame:
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, texts in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                yield asked(block, anchors(unpacked(texts)[1], length)[0], [], ranges)

    return blocks.select("block", "texts").mapInArrow(ask, "range long, block long, asked binary").withColumn("width", F.lit(1))


def passage_questions(blocks: DataFrame, window: int, ranges: int) -> DataFrame:
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, texts, bits in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                found = Passages(*unpacked(texts), bits, ranges, window)
                codes, more, key = (x[found.new] for x in (*found.digest, found.key))
                yield asked(block, codes, [more, key], ranges)

    return blocks.select("block", "texts", "anchor_bits").mapInArrow(ask, "range long, block long, asked binary").withColumn("width", F.lit(3))


def in_two_blocks(columns: list[np.ndarray]) -> np.ndarray:
    _, which, times = np.unique(columns[0], return_inverse=True, return_counts=True)
    return times[which] > 1


def has_smaller_key(columns: list[np.ndarray]) -> np.ndarray:
    """Whether the same passage stands in a text with a smaller key than the block's smallest."""
    first, second, key = columns[0], columns[1], columns[2].view(np.int64)
    order = np.lexsort((key, second, first))
    new = np.r_[True, (first[order][1:] != first[order][:-1]) | (second[order][1:] != second[order][:-1])]
    out = np.zeros(len(order), bool)
    out[order] = key[order][new][new.cumsum() - 1] < key[order]
    return out


def without_repeats(documents: DataFrame, key: str, text: str, window: int = 20) -> DataFrame:
    """Remove every word covered by ``window`` words that also start earlier: in a text with a smaller key, or before in the same one.

    Words are what stands between ASCII blanks. Returns (key, n_words, n_removed, kept) per row; ``kept`` holds the
    words that stay, joined by one space. Null texts have no words. Keys are integers; rows without one come last. Rows that share a
    key, or have none, are not earlier than each other. Other columns are not returned.
    """
    length, spark = window - PERIOD + 1, documents.sparkSession
    if length < 1:
        raise ValueError(f"a passage needs at least {PERIOD} words")
    blocks = stored(packed(documents, key, text), "text-blocks")
    ranges = max(2 * shuffle_partitions(spark), (blocks.agg(F.sum("size")).first()[0] or 0) // RANGE)
    repeated = stored(answers(anchor_questions(blocks, length, ranges), in_two_blocks).withColumnRenamed("bits", "anchor_bits"), "repeated-anchors")
    blocks = blocks.join(repeated, "block", "left")
    earlier = answers(passage_questions(blocks, window, ranges), has_smaller_key).withColumnRenamed("bits", "passage_bits")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, anchor_bits, passage_bits in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                keys, texts = unpacked(texts)
                found = Passages(keys, texts, anchor_bits, ranges, window)
                group = found.new.cumsum() - 1
                before = read_bits(passage_bits, found.digest[0][found.new], ranges)[group] | (found.key > found.key[found.new][group])
                before |= np.r_[False, (group[1:] == group[:-1]) & (found.text[1:] == found.text[:-1])][:len(group)]
                yield from kept_words(keys, texts, found.start[before], window)

    result = blocks.join(earlier, "block", "left").select("texts", "anchor_bits", "passage_bits").mapInArrow(
        remove, "key long, n_words long, n_removed long, kept string")
    return result.withColumnRenamed("key", key)


def kept_words(keys: np.ndarray, texts: list[bytes], starts: np.ndarray, window: int, rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The texts without the ``window`` words from each of ``starts`` on, which count the words of all texts."""
    words = [text.split() for text in texts]
    sizes = np.array([len(w) for w in words])
    change = np.zeros(sizes.sum() + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + window, -1)
    stays = np.split(change[:-1].cumsum() == 0, np.cumsum(sizes)[:-1])
    for at in range(0, len(words), rows):
        some = range(at, min(at + rows, len(words)))
        kept = [b" ".join(words[i] if stays[i].all() else [w for w, stay in zip(words[i], stays[i].tolist(), strict=True) if stay]) for i in some]
        yield pa.RecordBatch.from_arrays(
            [pa.array([None if keys[i] == LAST else int(keys[i]) for i in some], pa.int64()), pa.array(sizes[at:at + rows]),
             pa.array([int((~stays[i]).sum()) for i in some], pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            names=["key", "n_words", "n_removed", "kept"])
