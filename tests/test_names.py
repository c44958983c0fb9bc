"""Near-spelled names against comparing all pairs; the names are made up for the test."""

from __future__ import annotations

import random
from itertools import combinations

from starmart.plans.names import near_spelled, near_spelled_customer_names
from tests.sources import EXTRACT, write_sources


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_equals_all_pairs(spark):
    made = random.Random(4)
    names = {"", "a", "b", "ab", "abc", "é", "𝒶bc", "x" * 300, "x" * 299 + "y"}
    for _ in range(25):
        name = "".join(made.choices("abcdé ", k=made.randint(3, 14)))
        for _ in range(6):
            at = made.randrange(len(name) + 1)
            name = made.choice([name[:at] + made.choice("abé") + name[at:], name[:at] + name[at + 1:]])
            names.add(name)
    expected = {(a, b, n) for a, b in combinations(sorted(names), 2) if (n := distance(a, b)) in (1, 2)}
    found = near_spelled(spark.createDataFrame([(n,) for n in names], "name string"), "name").collect()
    assert len(found) == len(expected) > 50 and set(map(tuple, found)) == expected


def test_customers_are_counted_per_name(spark, tmp_path):
    rows = [("A1", "Blue  Hill"), ("a1 ", "BLUE HILL "), ("B2", "blue hill"), ("C3", "Blue Hull"), ("D4", "Green Dale"), ("D5", None)]
    customers = [{"customer_id": c, "source_db": "oltp1", "company_name": n, "extracted_at": EXTRACT} for c, n in rows]
    root = write_sources(spark, str(tmp_path / "sources"), {"customers": customers})
    assert [tuple(r) for r in near_spelled_customer_names(spark, root).collect()] == [("blue hill", "blue hull", 1, 2, 1)]
