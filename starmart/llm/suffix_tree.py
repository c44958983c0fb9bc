"""Scoring texts with a probabilistic suffix tree over words.

The tree's nodes are contexts: the last word, or the last two. Following Ron, Singer and Tishby (1996), a
context stays if its next-word distribution diverges from that of its longest suffix that stays; its
distribution is smoothed with the suffix's, down to single words. A word is scored in the longest context
that stays. Everything that training has seen ``least`` times takes part, so the tree grows with the corpus.

The tree is a stored table with a row per word sequence, named by a 64-bit code. The score of a text is a
sum over its sequences: what each adds as a word after its context, and as the context of the next word.
Texts are joined with the table; only its most frequent rows, whose number is bounded, are sent to every task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import stored

#: The token after a text's last word.
END = b""
DISCOUNT = 0.75
#: A code is the one of the sequence without its last word, rotated by this times its context's length, xor the one without its first.
TURN = 11
#: Bits of a code that number its place in a filter.
PLACES = 28
SUMS = ["n_known", "base", "tree"]


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), END]


def batches_of_texts(column: pa.Array, size: int = 1000) -> Iterator[list[list[bytes]]]:
    for at in range(0, len(column), size):
        yield [tokens(text) for text in column.slice(at, size).to_pylist()]


def sequences(texts: list[list[bytes]], depth: int) -> list[tuple[np.ndarray, ...]]:
    """For contexts of 0 to ``depth`` words: codes of (context, suffix, whole sequence) and the token where each ends."""
    words = np.empty(sum(map(len, texts)), dtype=object)
    words[:] = [w for text in texts for w in text]
    code = pd.util.hash_array(words, categorize=False)
    sizes = np.array([len(text) for text in texts])
    place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    found = [(np.zeros_like(code), code, code, np.arange(len(words)))]
    for length in range(1, depth + 1):
        turn, before = np.uint64(TURN * length), np.r_[code[:1], code[:-1]]
        whole = (before << turn | before >> np.uint64(64 - TURN * length)) ^ code
        ends = np.flatnonzero(place >= length)
        found.append((before[ends], code[ends], whole[ends], ends))
        code = whole
    return [(*(x.view(np.int64) for x in codes), ends) for *codes, ends in found]


def code_of(length: int) -> Column:
    """The code of a sequence from those of its context, of ``length`` words, and its suffix."""
    turned = F.shiftleft("context", TURN * length).bitwiseOR(F.shiftrightunsigned("context", 64 - TURN * length)) if length else F.lit(0).cast("long")
    return turned.bitwiseXOR(F.col("suffix"))


def filter_of(codes: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that has the places of all ``codes``; others may share them."""
    place = F.shiftrightunsigned("code", 64 - PLACES)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))
    found = codes.groupBy(F.shiftrightunsigned(place, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bitmap = np.zeros(1 << PLACES - 6, dtype=np.int64)
    bitmap[found.column("at").to_numpy()] = found.column("bits").to_numpy()
    return bitmap


def may_hold(bitmap: np.ndarray, codes: np.ndarray) -> np.ndarray:
    place = (codes.view(np.uint64) >> np.uint64(64 - PLACES)).astype(np.int64)
    return bitmap[place >> 6] >> (place & 63) & 1 > 0


def count_sequences(texts: DataFrame, length: int, shorter: DataFrame | None = None) -> DataFrame:
    """(code, context, suffix, n) of all words after contexts of ``length`` words.

    Sequences may be left out if one of their parts is not in ``shorter``.
    """
    shared = texts.sparkSession.sparkContext.broadcast(None if shorter is None else filter_of(shorter))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap, held = shared.value, []

        def table() -> pa.RecordBatch:
            context, suffix, code = map(np.concatenate, zip(*held))
            _, at, n = np.unique(code, return_index=True, return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(context[at]), pa.array(suffix[at]), pa.array(n)], names=["context", "suffix", "n"])

        for batch in batches:
            for words in batches_of_texts(batch.column(0)):
                codes = sequences(words, length)[-1][:3]
                if bitmap is not None:
                    kept = may_hold(bitmap, codes[0]) & may_hold(bitmap, codes[1])
                    codes = tuple(c[kept] for c in codes)
                held.append(codes)
                if sum(len(h[0]) for h in held) > 3_000_000:
                    yield table()
                    held = []
        if held:
            yield table()

    counted = texts.mapInArrow(count, "context long, suffix long, n long").groupBy("context", "suffix").agg(F.sum("n").alias("n"))
    return counted.withColumn("code", code_of(length))


def grow(counted: DataFrame, shorter: DataFrame, gain: float) -> DataFrame:
    """Smooth the distributions of all contexts of one length and find those whose texts gain by them.

    Returns (code, context, n) with ``p``, the log10 probability of the last word; ``after``, what it adds to that in the
    suffix; and ``weight``, the log10 weight of the suffix, null if the context doesn't stay. The test is the divergence between a context's distribution and its suffix's, times its
    count: the log-likelihood gained over the training texts, which must exceed ``gain`` for every word listed.
    """
    near = Window.partitionBy("context")
    rows = (counted.join(shorter.select(F.col("code").alias("suffix"), F.col("p").alias("below")), "suffix")
            .join(shorter.select(F.col("code").alias("context"), F.col("n").alias("seen")), "context"))
    rows = rows.withColumn("listed", F.sum("n").over(near)).withColumn("kinds", F.count("*").over(near))
    rest = 1 - (F.col("listed") - DISCOUNT * F.col("kinds")) / F.col("seen")
    rows = rows.withColumn("rest", F.greatest(F.least(rest, F.lit(1.0)), F.lit(1e-9)))
    rows = rows.withColumn("own", F.log10((F.col("n") - DISCOUNT) / F.col("seen") + F.col("rest") * F.pow(F.lit(10.0), "below")))
    gained = math.log(10) * F.sum(F.col("n") * (F.col("own") - F.col("below"))).over(near) + (F.col("seen") - F.col("listed")) * F.log("rest")
    rows, stays = rows.withColumn("stays", gained > gain * F.col("kinds")), F.col("stays")
    weight = F.log10("rest")
    return rows.select("code", "context", "n", F.when(stays, F.col("own")).otherwise(F.col("below")).cast("float").alias("p"),
                       F.when(stays, F.col("own") - weight - F.col("below")).otherwise(0.0).cast("float").alias("after"),
                       F.when(stays, weight).cast("float").alias("weight"))


def learn_tree(texts: DataFrame, depth: int = 2, least: int = 2, gain: float = 2.0) -> tuple[DataFrame, int, int]:
    """Learn from all ``texts`` (one column): the tree, the number of tokens and that of different ones.

    The tree has a row per ``code``: ``n``, ``n_known`` (1 for single words, whose base is the log10 of their count plus one),
    ``after`` (what is added where the sequence ends) and ``ahead`` (what is added to the word that follows).
    """
    words = stored(count_sequences(texts, 0), "word-counts")
    n, v = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    none = F.lit(0.0).cast("float")
    parts = [words.select("code", "n", F.lit(1).alias("n_known"), none.alias("after"), none.alias("ahead"))]
    level = words.filter(F.col("n") >= least).withColumn("p", F.log10(F.col("n") + 1) - math.log10(n + v + 1))
    for length in range(1, depth + 1):
        counted = count_sequences(texts, length, level if length > 1 else None).filter(F.col("n") >= least)
        level = stored(grow(counted, level, gain), "contexts")
        parts += [level.filter("after != 0").select("code", "n", F.lit(0), "after", none),
                  level.filter("weight IS NOT NULL").groupBy("context").agg(F.max("weight").alias("weight"))
                  .select("context", F.lit(0).cast("long"), F.lit(0), none, "weight")]
    largest = [F.max("n").alias("n"), F.max("n_known").alias("n_known")]
    sums = [F.sum(c).cast("float").alias(c) for c in ("after", "ahead")]
    return stored(reduce(DataFrame.union, parts).groupBy("code").agg(*largest, *sums), "suffix-tree"), n, v


def score_texts(documents: DataFrame, key: str, text: str, training: Column, depth: int = 2, least: int = 2, share: float = 2e-6) -> DataFrame:
    """Learn from the rows where ``training`` holds and score the whole text of every row.

    Returns the key, ``n_tokens`` and ``n_known`` (tokens, and those that training has seen), ``train_tokens``,
    ``base_score`` (log10 probability by single-word counts, plus one) and ``score`` (by the tree). Null texts are
    empty: one end token. Rows that repeat a key are scored one by one. Sequences that make up ``share`` of the training
    tokens are looked up in memory, all others by a join; the result does not depend on it.
    """
    tree, n, v = learn_tree(documents.filter(training).select(text), depth, least)
    base = F.col("n_known") * F.log10(F.col("n") + 1)
    tree = tree.select("code", "n", "n_known", base.alias("base"), (base + F.col("after") + F.col("ahead")).alias("tree"))
    often = F.col("n") > share * n
    frequent = tree.filter(often).toPandas().sort_values("code")
    shared = documents.sparkSession.sparkContext.broadcast(
        (frequent.code.to_numpy(np.int64), frequent[SUMS].to_numpy(np.float64), filter_of(tree.filter(~often))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (known, values, bitmap), row = shared.value, TaskContext.get().partitionId() << 33
        for batch in batches:
            at = 0
            for words in batches_of_texts(batch.column(1), 500):
                sizes = np.array([len(w) for w in words])
                of = np.repeat(np.arange(len(words)), sizes)
                sums, codes, owners = np.zeros((len(SUMS), len(words))), [], []
                for _, _, code, ends in sequences(words, depth):
                    place = np.minimum(np.searchsorted(known, code), max(len(known) - 1, 0))
                    listed = known[place] == code if len(known) else np.zeros(len(code), dtype=bool)
                    for i in range(len(SUMS)):
                        sums[i] += np.bincount(of[ends[listed]], values[place[listed], i], len(words))
                    rest = ~listed & may_hold(bitmap, code)
                    codes.append(code[rest])
                    owners.append(of[ends[rest]])
                owner = np.concatenate(owners)
                rest = np.concatenate(codes)[np.argsort(owner, kind="stable")]
                offsets = np.r_[0, np.cumsum(np.bincount(owner, minlength=len(words)))].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + len(words))), batch.column(0).slice(at, len(words)), pa.array(sizes), *map(pa.array, sums),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(rest))], names=["row", key, "n_tokens", *SUMS, "rest"])
                row, at = row + len(words), at + len(words)

    kind = documents.schema[key].dataType.simpleString()
    scored = stored(documents.select(key, text).mapInArrow(
        score, f"row long, `{key}` {kind}, n_tokens long, n_known double, base double, tree double, rest array<bigint>"), "scored-texts")
    more = (scored.select("row", F.explode("rest").alias("code")).join(tree.filter(~often), "code")
            .groupBy("row").agg(*[F.sum(c).alias(f"more_{c}") for c in SUMS]))
    known, base, score_ = (F.col(c) + F.coalesce(f"more_{c}", F.lit(0)) for c in SUMS)
    unseen = F.col("n_tokens") * math.log10(n + v + 1)
    return scored.drop("rest").join(more, "row", "left").select(
        key, "n_tokens", known.cast("long").alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        (base - unseen).alias("base_score"), (score_ - unseen).alias("score"))
