"""Loads that store their result refuse to publish a table that breaks its rules."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starmart.operators import checks
from starmart.operators.components import connected_components
from starmart.operators.publish import StarCheckFailed, publish_table
from starmart.plans import dims
from starmart.spec import DIM_CUSTOMERS


def test_repeated_key_is_not_published(spark, sf0001, scratch):
    load = dims.dim_customers_load(spark, sf0001)
    good, bad = f"{scratch}/good", f"{scratch}/bad"
    assert publish_table(load.table, load.quarantine, DIM_CUSTOMERS, good).count() == load.table.count()
    assert os.path.exists(f"{good}/published") and spark.read.parquet(f"{good}/quarantine").columns[-1] == "reason"
    with pytest.raises(StarCheckFailed):
        publish_table(load.table.union(load.table.limit(1)), load.quarantine, DIM_CUSTOMERS, bad)
    assert not os.path.exists(f"{bad}/published")


def test_rows_are_judged_while_written(spark, scratch, monkeypatch):
    rows = [(1, "A", "Alpha"), (2, "B", None), (3, "C", "x" * 41), (4, "TOOLONG", None)]
    table = spark.createDataFrame(rows, "customer_key long, customer_id string, company_name string")
    table = table.select(*[F.col(c.name) if c.name in table.columns else F.lit(None).cast(c.dtype).alias(c.name) for c in DIM_CUSTOMERS.columns])
    with pytest.raises(StarCheckFailed) as failed:
        publish_table(table, table.limit(0), DIM_CUSTOMERS, f"{scratch}/rows")
    assert failed.value.violations == 4
    # Without broken rows, the stored table is not searched for them.
    monkeypatch.setattr(checks, "check_rows", None)
    assert publish_table(table.filter("customer_key = 1"), table.limit(0), DIM_CUSTOMERS, f"{scratch}/row").count() == 1


def test_long_chain_needs_few_rounds(spark, monkeypatch):
    from starmart.operators import components

    rounds = []
    small_star = components._small_star
    monkeypatch.setattr(components, "_small_star", lambda edges: rounds.append(1) or small_star(edges))
    pairs = spark.range(1000).selectExpr("id AS a", "id + 1 AS b").union(spark.createDataFrame([(5000, 5000), (None, 3)], "a long, b long"))
    found = {r.node: r.component for r in connected_components(pairs, "a", "b").collect()}
    assert found == {i: 0 for i in range(1001)} | {5000: 5000}
    assert len(rounds) <= 15
