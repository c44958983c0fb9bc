"""The conversation trie against one built from all prefixes; the conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from starmart.llm.turns import SearchTree, prefix_trie

SCHEMA = "chat long, at int, role string, text string, depth string"


def plain(rows: list[tuple]) -> list[tuple]:
    said = defaultdict(list)
    for chat, at, role, text, _ in rows:
        if chat is not None:
            said[chat] += [(at, role or "", text or "")] if at is not None else []
    said = {chat: tuple(turn[1:] for turn in sorted(turns)) for chat, turns in said.items()}
    members = defaultdict(list)
    for chat in sorted(said):
        for depth in range(len(said[chat]) + 1):
            members[said[chat][:depth]].append(chat)
    children, leaves, saved = Counter(node[:-1] for node in members if node), Counter(), Counter()
    for node, chats in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(chats) - 1) * len(node[-1][1]) if node else 0
    found = []
    for node, chats in members.items():
        ends = ",".join(str(chat) for chat in chats if said[chat] == node)
        found.append((chats[0], len(node), members[node[:-1]][0] if node else None, len(chats), children[node], leaves[node], saved[node],
                      hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=repr)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    made = random.Random(5)
    found = []
    for chat in range(400):
        # A third of all conversations is the same.
        turns = ["hello", "hi", "bye"] if chat % 3 == 0 else made.choices(["hello", "hi", "bye", "été", "", None], k=made.randint(0, 6))
        found += [(chat, at, made.choice(["user", None]) if chat % 3 else "user", text, "x") for at, text in enumerate(turns)]
        found += [(chat, None, None, None, None)]
    found += [(None, 1, "user", "lost", None), (1000, 1, "user", "b", None), (1000, 1, "user", "a", None), (1000, 1, "user", "a", None)]
    return found + [(1001 + i, at, "user", "more " * (at % 7), None) for i in range(3) for at in range(700 + i)]


@pytest.mark.parametrize("parts", [1, 8, 60])
def test_equals_all_prefixes(spark, rows, parts):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        found = prefix_trie(spark.createDataFrame(rows, SCHEMA), "chat", "at", "role", "text").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, found), key=repr) == plain(rows)


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA), "chat", "at", "role", "text").collect() == []


def test_search_tree_is_balanced():
    tree = SearchTree([[turn] for turn in range(1023)])
    steps = {}
    for node in range(1, 1024):
        for link in (tree.low[node], tree.high[node]):
            if link:
                steps[link] = steps.get(node, 0) + 1
    assert len(steps) == 1022 and max(steps.values()) < 10
