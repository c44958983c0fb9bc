"""Repeated passages against a plain comparison of all windows, on texts made up for the tests."""

from __future__ import annotations

import random

import pytest

from starmart.llm import passages

SCHEMA = "doc_id long, text string, kept string, n_words string"


def plain(rows: list[tuple], window: int) -> list[tuple]:
    """(key, n_words, n_removed, kept) by looking up every window of words in a dictionary."""
    least: dict = {}
    texts = [(float("inf") if key is None else key, (text or "").encode().split()) for key, text in rows]
    for key, words in texts:
        for at in range(len(words) - window + 1):
            passage = tuple(words[at:at + window])
            least[passage] = min(key, least.get(passage, key))
    found = []
    for (key, words), (name, _) in zip(texts, rows, strict=True):
        gone, seen = set(), set()
        for at in range(len(words) - window + 1):
            passage = tuple(words[at:at + window])
            if least[passage] < key or passage in seen:
                gone.update(range(at, at + window))
            seen.add(passage)
        found.append((name, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return sorted(found, key=repr)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    made = random.Random(7)
    vocabulary = [f"wörd{i}" for i in range(200)]
    shared = [made.choices(vocabulary, k=n) for n in (19, 20, 21, 33, 60, 200) for _ in range(4)]
    found = []
    for key in range(250):
        words = []
        for _ in range(made.randint(0, 6)):
            passage = made.choice(shared)
            at = made.randrange(len(passage))
            words += passage[at:at + made.randint(5, 60)] if made.random() < 0.7 else made.choices(vocabulary, k=made.randint(1, 40))
        found.append((key, made.choice([" ", "\n\n", " \t", "\r\n"]).join(words)))
    copy = " ".join(shared[-1])
    odd = [(300, None), (301, ""), (302, " \n"), (303, "a\0b a\0b \x1c"), (304, copy), (304, copy), (304, copy + " end"), (None, copy), (None, "x " + copy), (-5, copy)]
    return found + odd + [(400, " ".join(made.choices("ab", k=30_000)))]


@pytest.mark.parametrize(("window", "block"), [(20, 4 << 20), (20, 3000), (13, 3000), (31, 20_000)])
def test_equals_plain_comparison(spark, rows, monkeypatch, window, block):
    monkeypatch.setattr(passages, "BLOCK", block)
    documents = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA).repartition(4)
    found = [tuple(row) for row in passages.without_repeats(documents, "doc_id", "text", window).collect()]
    assert sorted(found, key=repr) == plain(rows, window)
    assert sum(row[2] for row in found) > 1000


def test_no_texts(spark):
    assert passages.without_repeats(spark.createDataFrame([], SCHEMA), "doc_id", "text").collect() == []


def test_cover_has_every_distance():
    assert {(a - b) % passages.PERIOD for a in passages.COVER for b in passages.COVER} == set(range(passages.PERIOD))
