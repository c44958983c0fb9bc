"""Streaming loads converge to the batch answer whatever the arrival order, replays and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from starmart.plans import facts
from starmart.plans.sql import reference_sql
from starmart.sources.extracts import read_source
from starmart.spec import SOURCE_SCHEMAS
from starmart.streaming import orders
from tests.oracle import assert_same


def _split_copy(spark, src_root: str, dst_root: str, parts: int = 3) -> list:
    """Copy the extracts; lines and headers become folders whose rows arrive in ``parts`` files,
    shuffled across files, with some rows replayed in a second file."""
    later = []
    for table in SOURCE_SCHEMAS:
        df = read_source(spark, src_root, table, None)
        path = os.path.join(dst_root, f"src_{table}.parquet")
        if table not in ("order_details", "orders"):
            df.write.mode("overwrite").parquet(path)
            continue
        tagged = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
        replay = df.sample(fraction=0.05, seed=3).withColumn("_part", F.lit(parts - 1))
        both = tagged.unionByName(replay)
        for p in range(parts):
            piece = both.filter(F.col("_part") == p).drop("_part").coalesce(1)
            if p < parts - 1:
                piece.write.mode("append").parquet(path)
            else:
                later.append((piece, path))
    return later


def test_fact_stream_with_restart_matches_batch(spark, sf0001, scratch):
    root = os.path.join(scratch, "src")
    later = _split_copy(spark, sf0001, root)
    work = os.path.join(scratch, "work")
    orders.stream_fact_load(spark, root, work, max_files=1)
    for piece, path in later:  # files that arrive after a restart
        piece.write.mode("append").parquet(path)
    got = orders.stream_fact_load(spark, root, work, max_files=1)
    want = facts.load_fact_orders(spark, root)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert want.count() > 0


def test_daily_counts_stream_matches_reference(spark, sf0001, scratch):
    root = os.path.join(scratch, "src")
    for piece, path in _split_copy(spark, sf0001, root):
        piece.write.mode("append").parquet(path)
    got = orders.stream_daily_order_counts(spark, root, os.path.join(scratch, "work"), max_files=1)
    assert_same(got.select(*orders.DAILY_COLUMNS), root, reference_sql("stream_daily_order_counts"))


def test_header_join_stream_matches_reference(spark, sf0001, scratch):
    root = os.path.join(scratch, "src")
    for piece, path in _split_copy(spark, sf0001, root):
        piece.write.mode("append").parquet(path)
    got = orders.stream_order_header_join(spark, root, os.path.join(scratch, "work"), max_files=1)
    assert_same(got, root, reference_sql("stream_order_header_join"))


def test_header_join_stream_after_restart(spark, sf0001, scratch):
    root, work = os.path.join(scratch, "src"), os.path.join(scratch, "work")
    later = _split_copy(spark, sf0001, root)
    orders.stream_order_header_join(spark, root, work, max_files=1)
    for piece, path in later:  # lines and headers of earlier orders, some of them replayed
        piece.write.mode("append").parquet(path)
    assert_same(orders.stream_order_header_join(spark, root, work, max_files=1), root, reference_sql("stream_order_header_join"))
    assert not os.path.exists(os.path.join(work, "_checkpoint", "state")), "no rows are held in memory between batches"
