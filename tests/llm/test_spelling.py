"""Spelling variants against a comparison of all pairs of words, made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from starmart.llm import spelling


def one_apart(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    a, b = sorted((a, b), key=len)
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[at + 1:] == b[at + 1:] if len(a) == len(b) else a[at:] == b[at + 1:]


def plain(words: list, least_length: int, least: int) -> list[tuple]:
    counts = {w: n for w, n in Counter(w for w in words if w is not None).items() if len(w) >= least_length and n >= least}
    near = {w: [x for x in counts if one_apart(w, x)] for w in counts}
    best = {w: min(found, key=lambda x: (-counts[x], x)) for w, found in near.items() if found}
    form = {w: x for w, x in best.items() if counts[x] >= 10 * counts[w]}
    found = []
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        found.append((w, n, len(near[w]), form.get(w), counts.get(form.get(w)), root))
    return sorted(found)


@pytest.fixture(scope="module")
def words() -> list:
    made = random.Random(3)
    found: list = [None, None, "", "", "a" * 5000, "a" * 5000, "a" * 5001, "a" * 5001, "b" + "a" * 4999, "b" + "a" * 4999]
    for _ in range(60):
        word = "".join(made.choices("abcdeü𝒶", k=made.choice([1, 2, 3, 4, 5, 6, 7, 8, 12])))
        found += [word] * made.choice([1, 2, 30, 300, 3000])
        for _ in range(12):
            at, letter = made.randrange(len(word) + 1), made.choice("abcdeü")
            variant = made.choice([word[:at] + letter + word[at:], word[:at] + word[at + 1:], word[:at] + letter + word[at + 1:]])
            found += [variant] * made.choice([1, 2, 3, 30])
    return found


@pytest.mark.parametrize(("least_length", "branch"), [(1, 20_000), (1, 5), (7, 3)])
def test_equals_all_pairs(spark, words, monkeypatch, least_length, branch):
    monkeypatch.setattr(spelling, "BRANCH", branch)
    table = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    expected = plain(words, least_length, 2)
    assert sorted(map(tuple, spelling.group_variants(table, "word", least_length).collect())) == expected
    assert sum(row[3] is not None for row in expected) > 20


def test_roots_follow_all_forms(spark):
    words = [w for i, w in enumerate(["aaaaaaa", "baaaaaa", "bbaaaaa", "bbbaaaa"]) for _ in range(2 * 10 ** i)]
    found = {row.word: row.root for row in spelling.group_variants(spark.createDataFrame([(w,) for w in words], "w string"), "w").collect()}
    assert found == dict.fromkeys(words, "bbbaaaa")


def test_words_in_texts(spark):
    texts = spark.createDataFrame([(1, "Ab, ÄB ab-c1d"), (2, None), (3, "")], "word long, text string")
    assert sorted(row.word for row in spelling.words_in(texts, "text").collect()) == ["ab", "ab", "c", "d", "Äb"]
    assert spelling.group_variants(spelling.words_in(texts.limit(0), "text"), "word").count() == 0
