"""Estimates within their stated bounds, models on held-out rows, graph and streaming jobs
against brute-force answers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from starmart.plans import dims, learn
from starmart.spec import SOURCE_SCHEMAS
from starmart.streaming import streams
from tests.oracle import duckdb_rows
from tests.sources import d, small_star_sources, write_sources


def test_imputation_held_out_accuracy(spark, sf001):
    pred = learn.impute_missing_category(spark, sf001).filter("held_out")
    _, truth = duckdb_rows(sf001, """SELECT product_id, source_db, category_id FROM (SELECT *, row_number() OVER
        (PARTITION BY source_db, product_id ORDER BY extracted_at DESC) rn FROM src_products) WHERE rn = 1""")
    actual = {(p, s): c for p, s, c in truth}
    rows = pred.collect()
    hits = sum(1 for r in rows if actual[(r.product_id, r.source_db)] == r.predicted_category_id)
    assert len(rows) > 20 and hits / len(rows) >= 0.8


def _components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        parent.setdefault(a, a)
        parent.setdefault(b, b)
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_entity_resolution_matches_union_find(spark, sf001):
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in learn.customer_entity_resolution(spark, sf001).collect()}
    links = learn.customer_links(spark, sf001).collect()
    by_link: dict[str, list[str]] = {}
    for r in links:
        by_link.setdefault(r.link, []).append(r.code)
    pairs = [(c, c) for c in got] + [(cs[0], c) for cs in by_link.values() for c in cs[1:]]
    comp = _components(pairs)
    sizes: dict[str, int] = {}
    for root in comp.values():
        sizes[root] = sizes.get(root, 0) + 1
    assert got == {c: (comp[c], sizes[comp[c]]) for c in comp}
    assert any(size > 1 for _, size in got.values())


def test_stream_dedupe_survives_restart(spark, sf001, scratch):
    work = os.path.join(scratch, "dedupe")
    first = streams.stream_order_line_dedupe(spark, sf001, work).count()
    again = streams.stream_order_line_dedupe(spark, sf001, work).count()
    _, ((n,),) = duckdb_rows(sf001, "SELECT count(*) FROM (SELECT DISTINCT * FROM src_order_details)")
    assert first == again == n


def test_stream_customer_upsert_equals_batch(spark, sf0001, scratch):
    up = streams.stream_customer_upsert(spark, sf0001, os.path.join(scratch, "cust"))
    batch = dims.load_dim_customers(spark, sf0001)
    cols = [c for c in batch.columns if c != "customer_key"]
    assert up.select(cols).exceptAll(batch.select(cols)).count() == 0
    assert batch.select(cols).exceptAll(up.select(cols)).count() == 0
    k = up.agg(F.min("customer_key"), F.max("customer_key"), F.count_distinct("customer_key")).first()
    assert tuple(k) == (1, up.count(), up.count())


def test_customer_keeps_its_key_after_an_absence(spark, scratch):
    handler = streams._CustomerUpsert(spark, os.path.join(scratch, "keys"))
    schema = SOURCE_SCHEMAS["customers"]

    def arrive(batch, day, **names):
        rows = [{"customer_id": c, "source_db": "oltp1", "company_name": n, "extracted_at": d(f"2025-01-0{day} 00:00:00")}
                for c, n in names.items()]
        handler(spark.createDataFrame([tuple(r.get(f) for f in schema.names) for r in rows], schema), batch)
        return {r.customer_id: r.customer_key for r in handler.current().collect()}

    assert arrive(0, 1, A="Alpha", B="Beta") == {"A": 1, "B": 2}
    assert arrive(1, 2, B="B" * 500) == {"A": 1}  # too wide to store, so set aside
    assert arrive(2, 3, D="Delta") == {"A": 1, "D": 3}
    assert arrive(3, 4, B="Beta") == {"A": 1, "B": 2, "D": 3}


def test_time_arithmetic_ignores_session_time_zone(spark, sf0001):
    from starmart.plans import audits
    from starmart.streaming.orders import daily_order_counts
    from starmart.sources.extracts import read_source

    def run():
        lat = sorted(map(tuple, audits.order_extract_latency(spark, sf0001).collect()), key=repr)
        lag = sorted(map(tuple, audits.order_fulfilment_lag(spark, sf0001).collect()), key=repr)
        daily = sorted(map(tuple, daily_order_counts(read_source(spark, sf0001, "order_details", None),
                                                     read_source(spark, sf0001, "orders", None)).collect()), key=repr)
        return lat, lag, daily

    old = spark.conf.get("spark.sql.session.timeZone")
    base = run()
    try:
        for tz in ("Pacific/Apia", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            assert run() == base, tz
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_forecast_and_segments_ignore_a_mistyped_date(spark, scratch):
    """One order of a made-up source is dated 2048, long after the latest extract."""
    tables = small_star_sources()
    tables["orders"].append({**tables["orders"][0], "order_id": 30, "order_date": d("2048-01-01"), "required_date": d("2048-01-02")})
    tables["customers"].append({**tables["customers"][0], "customer_id": "C0002"})
    tables["orders"].append({**tables["orders"][0], "order_id": 31, "order_date": d("1996-07-01"), "customer_id": "C0002"})
    tables["order_details"] += [{**tables["order_details"][0], "order_id": 30}, {**tables["order_details"][0], "order_id": 31, "product_id": 1}]
    root = write_sources(spark, os.path.join(scratch, "mistyped"), tables)
    found = {r.product_id: r for r in learn.forecast_daily_quantity(spark, root).collect()}
    assert {str(r.forecast_start) for r in found.values()} == {"1996-07-05"}
    assert found[2].forecast_quantity == 4 / 91 * 28 and found[3].forecast_quantity == 2 / 91 * 28
    segments = learn.customer_segments(spark, root, k=2).collect()
    assert sorted((r.customer_id, r.recency_days) for r in segments) == [("C0001", 0), ("C0002", 3)]
    assert len({r.segment for r in segments}) == 2
