"""Grouping words with their spelling variants, found in a frequency-vector trie.

A word's frequency vector counts its letters by group. The trie arranges all words by these counts, one group a level. One
inserted, deleted or replaced letter raises at most one count by one, the surplus, and lowers at most one, the
deficit. A search therefore goes down with a budget of one of each, and takes the surplus first, so that it finds every
pair from one side only. The words of the leaves it reaches are compared letter by letter.

Near words of six letters or more share their first three letters or their last three, so there is a trie for every
beginning and every ending, and one for short words. Where a trie has more than ``BRANCH`` words below one node, its top levels
are rows: every word is sent to the branches that its search enters. The levels below are arrays within a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.batches import with_results
from starmart.session import shuffle_partitions, stored

#: A letter's group is its code point modulo 32. The common letters come first, as they tell most words apart.
LEVELS = [ord(letter) % 32 for letter in "enitrsadhulocgmbfwpkvzyjxq"] + [0, 27, 28, 29, 30, 31]
#: Counts take two bits each, so larger ones stand as this.
MOST = 3
SHIFTS = np.arange(62, -1, -2, dtype=np.uint64)
#: Words in a branch, and states of a search that are held at a time.
BRANCH, STATES = 20_000, 200_000
#: Below this length, one letter can be part of the first three and the last three.
SHORT = 6
#: What a search may have spent so far.
NOTHING, SURPLUS, BOTH = range(3)


def words_in(documents: DataFrame, text: str, least: int = 1, letters: str = "A-Za-z\u00C0-\u00FF", keep: list[str] | None = None) -> DataFrame:
    """One row per run of at least ``least`` letters in the texts, as ``word``, with only A-Z in lower case; null texts have none."""
    runs = F.regexp_extract_all(F.col(text), F.lit(f"[{letters}]{{{least},}}"), F.lit(0))
    found = documents.select(*[c for c in keep or [] if c != "word"], F.explode(runs).alias("word"))
    return found.withColumn("word", F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def letters_of(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The code points of all words in one array, where each word starts, and its length."""
    length = np.array([len(w) for w in words], np.int64)
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), np.cumsum(length) - length, length


def vectors(words: list[str]) -> np.ndarray:
    """Frequency vectors, two bits for each level from the top."""
    letters, _, length = letters_of(words)
    of = np.repeat(np.arange(len(words)), length)
    counts = np.bincount(of * 32 + letters % 32, minlength=32 * len(words)).reshape(-1, 32)[:, LEVELS]
    return (np.minimum(counts, MOST).astype(np.uint64) << SHIFTS).sum(1, dtype=np.uint64).view(np.int64)


def roots(word: str) -> Column:
    """The tries that hold a word: that of its first three letters, that of its last three, and that of short words."""
    short = F.when(F.length(word) <= SHORT, F.lit(""))
    return F.array_compact(F.array(F.concat(F.lit("^"), F.substring(word, 1, 3)), F.concat(F.lit("$"), F.substring(word, -3, 3)), short))


def top(vector: str, levels: int) -> Column:
    return F.shiftrightunsigned(F.shiftrightunsigned(vector, 1), 63 - 2 * levels)


def entered(levels: int) -> Column:
    """The branches below the top ``levels`` that the search for a word enters, its own first."""
    own = top("vector", levels)
    steps = [1 << 2 * (levels - 1 - i) for i in range(levels)]
    counts = [F.shiftrightunsigned("vector", 62 - 2 * i).bitwiseAND(F.lit(MOST)) for i in range(levels)]
    found = [own]
    for i in range(levels):
        found.append(F.when(counts[i] < MOST, own + steps[i]))
        found += [F.when((counts[i] < MOST) & (counts[j] > 0), own + (steps[i] - steps[j])) for j in range(i + 1, levels)]
    return F.array_compact(F.array(*found))


def one_apart(letters: np.ndarray, start: np.ndarray, length: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which pairs of different words differ by exactly one inserted, deleted or replaced letter."""
    near = np.zeros(len(a), bool)
    possible = np.flatnonzero(np.abs(length[a] - length[b]) < 2)
    possible = possible[np.argsort(length[a[possible]], kind="stable")]
    at = 0
    while at < len(possible):
        rows = possible[at:at + max(1, 2_000_000 // int(length[a[possible[at]]] + 8))]
        rows = rows[length[a[rows]] <= length[a[rows[0]]] + 8]
        at += len(rows)
        x, y = a[rows], b[rows]
        shorter = np.minimum(length[x], length[y])
        place = np.arange(shorter.max() + 1)
        inside = place < shorter[:, None]

        def equal(first_x: np.ndarray, first_y: np.ndarray, step: int) -> np.ndarray:
            i, j = (np.where(inside, first[:, None] + step * place, 0) for first in (first_x, first_y))
            return ((letters[i] == letters[j]) & inside).argmin(1)

        same = equal(start[x], start[y], 1) + equal(start[x] + length[x] - 1, start[y] + length[y] - 1, -1)
        near[rows] = same >= np.maximum(length[x], length[y]) - 1
    return near


def candidates(vector: np.ndarray, branch: np.ndarray, levels: int, node: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows whose words may be near, from a depth-first search for the word of every row.

    A row stands for a word that searches below ``node``, which is ``branch`` of a trie's top ``levels``. Words are found where they stand
    in a branch of their own.
    """
    vector, tops = vector.view(np.uint64), np.arange(2 * levels - 2, -1, -2)
    counts = (vector[:, None] >> SHIFTS & np.uint64(MOST)).astype(np.int64)
    spent = (counts[:, :levels] != (branch[:, None] >> tops & MOST)).sum(1)
    here = np.flatnonzero(spent == NOTHING)
    here = here[np.lexsort((vector[here], node[here]))]
    children, at, width = [], node[here], MOST + 3
    size = int(node.max(initial=0)) + 1
    for level in range(levels, len(LEVELS)):
        edge = at * width + counts[here, level] + 1
        table = np.full(size * width, -1, np.int64)
        at = np.r_[0, np.cumsum(edge[1:] != edge[:-1])][:len(here)]
        size = int(at.max(initial=0)) + 1
        table[edge] = at
        children.append(table)
    first = np.searchsorted(at, np.arange(size + 1))
    place = np.zeros(len(vector), np.int64)
    place[here] = np.arange(len(here))
    todo = [(levels, np.arange(len(vector)), node, spent)]
    while todo:
        level, row, at, state = todo.pop()
        if len(row) > STATES:
            half = len(row) // 2
            todo += [(level, row[part], at[part], state[part]) for part in (slice(half), slice(half, None))]
        elif level < len(LEVELS):
            table, edge = children[level - levels], at * width + counts[row, level] + 1
            found = []
            for taken, step, after in ((state >= NOTHING, 0, 0), (state == NOTHING, 1, 1), (state == SURPLUS, -1, 1)):
                child = table[edge[taken] + step]
                there = child >= 0
                found.append((row[taken][there], child[there], state[taken][there] + after))
            todo.append((level + 1, *map(np.concatenate, zip(*found, strict=True))))
        else:
            begin = np.where(state == NOTHING, place[row] + 1, first[at])
            size = first[at + 1] - begin
            which = np.repeat(np.arange(len(row)), size)
            yield row[which], here[begin[which] + np.arange(len(which)) - np.repeat(np.cumsum(size) - size, size)]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """For words with near ones: (word, n_near, other, other_n), where ``other`` is the near word of largest ``n``, the smallest of several.

    ``vocabulary`` has (word, n, vector), each word once.
    """
    held = vocabulary.withColumn("root", F.explode(roots("word")))
    levels = 0
    while levels < len(LEVELS) - 1 and (held.groupBy("root", top("vector", levels)).count().agg(F.max("count")).first()[0] or 0) > BRANCH:
        levels += 1
    parts = max(shuffle_partitions(vocabulary.sparkSession), held.count() // BRANCH)

    def search(table: pa.Table) -> pa.Table:
        words, root = table.column("word").combine_chunks(), table.column("root").combine_chunks().dictionary_encode()
        branch, n = table.column("branch").to_numpy(), table.column("n").to_numpy()
        _, node = np.unique(root.indices.to_numpy() * (branch.max() + 1) + branch, return_inverse=True)
        kind = np.array([name[:1] for name in root.dictionary.to_pylist()])[root.indices.to_numpy()]
        letters, start, length = letters_of(words.to_pylist())
        pairs = [np.zeros((2, 0), np.int64)]
        for a, b in candidates(table.column("vector").to_numpy(), branch, levels, node):
            near = one_apart(letters, start, length, a, b)
            a, b = a[near], b[near]
            # Each pair counts in one trie: that of short words, else that of the first letters, else that of the last.
            short = np.minimum(length[a], length[b]) < SHORT
            begin = np.all([letters[start[a] + i * ~short] == letters[start[b] + i * ~short] for i in range(3)], axis=0)
            pairs.append(np.stack([a, b])[:, np.where(kind[a] == "", short, ~short & ((kind[a] == "^") | ~begin))])
        a, b = np.concatenate(pairs, axis=1)
        word, other = np.r_[a, b], np.r_[b, a]
        rank = np.empty(len(words), np.int64)
        rank[pc.sort_indices(words).to_numpy()] = np.arange(len(words))
        order = np.lexsort((rank[other], -n[other], word))
        found, at, times = np.unique(word[order], return_index=True, return_counts=True)
        best = other[order][at]
        return pa.table({"word": words.take(pa.array(found)), "n_near": times, "n": n[best], "other": words.take(pa.array(best))})

    sent = held.select("root", F.explode(entered(levels)).alias("branch"), "word", "n", "vector")
    found = sent.groupBy(F.pmod(F.xxhash64("root", "branch"), F.lit(parts)).alias("part")).applyInArrow(search, "word string, n_near long, n long, other string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), "other")).alias("best")).select(
        "word", "n_near", F.col("best.other").alias("other"), (-F.col("best.less")).alias("other_n"))


def group_variants(words: DataFrame, word: str, least_length: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """Give every word its usual form: the most frequent word one letter away, if that is ``ratio`` times as frequent.

    ``words`` has a row per occurrence; nulls are left out. Words count from ``least_length`` letters and ``least``
    occurrences on. Returns one row per word: ``word``; ``n``, its occurrences; ``n_near``, the number of words that differ from it by one
    inserted, deleted or replaced letter; ``form``, its usual form, and ``form_n``, null if it has none; ``root``, the last form
    that is reached from form to form, or the word itself. Of equally frequent forms the first in code-point order counts.
    """
    counted = words.select(F.col(word).alias("word")).filter(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least)
    vocabulary = stored(with_results(counted, ["word"], T.StructType([T.StructField("vector", T.LongType())]), lambda x: [vectors(x)]), "vocabulary")
    usual = F.col("other_n") >= ratio * F.col("n")
    found = stored(vocabulary.drop("vector").join(near_words(vocabulary), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(usual, F.col("other")).alias("form"),
        F.when(usual, F.col("other_n")).alias("form_n")), "usual-forms")
    # Counts grow by the ratio from form to form, and every round doubles the steps taken.
    steps = math.log(found.agg(F.max("n")).first()[0] or 1, ratio)
    roots = found.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(steps, 1)))):
        roots = stored(roots, "roots")
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return found.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
