"""Dimension and fact loads on hand-made sources where every merge branch matters."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starmart.plans import dims, facts
from starmart.plans.warehouse import (
    BuildStopped, StarCheckFailed, build_warehouse, published_build, read_table, resume_warehouse_build,
)
from tests.sources import d, money, small_star_sources, write_sources


@pytest.fixture()
def star_root(spark, scratch):
    return write_sources(spark, os.path.join(scratch, "src"), small_star_sources())


def test_product_merge_keeps_first_source_values_but_last_name(spark, star_root):
    rows = dims.load_dim_products(spark, star_root).orderBy("product_key").collect()
    got = [(r.product_key, r.product_id, r.product_name, r.unit_price, r.category_name) for r in rows]
    # Salt has no category and drops; product 2 keeps oltp1's price and category, oltp2's name.
    assert got == [(1, 1, "Tea", money(10), "Pantry"), (2, 2, "Brown rice", money(5), "Pantry"),
                   (3, 3, "Oil", money(8), "Organic")]


def test_customer_codes_match_ignoring_case_and_trailing_spaces(spark, star_root):
    rows = dims.load_dim_customers(spark, star_root).collect()
    assert [(r.customer_key, r.customer_id, r.company_name) for r in rows] == [(1, "C0001", "Alpha Ltd")]
    insert_only = dims.insert_only_dim_customers(spark, star_root).collect()
    assert [(r.customer_id, r.company_name) for r in insert_only] == [("C0001", "Alpha")]


def test_fact_merge_and_drops(spark, star_root):
    rows = facts.load_fact_orders(spark, star_root).orderBy("product_key").collect()
    got = [(r.product_key, r.supplier_key, r.order_date_key, r.required_date_key, r.shipped_date_key, r.order_id,
            r.quantity, r.total_price) for r in rows]
    # Off-midnight, null required date and uncategorised product lines drop; the shared
    # (product, customer, day) keeps oltp1's measures with oltp2's order number.
    assert got == [(2, 1, 19960704, 19960801, None, 20, 4, money(20)), (3, 2, 19960704, 19960815, None, 20, 2, money(16))]
    net = {r.product_key: r.total_price for r in facts.fact_net_totals(spark, star_root).collect()}
    assert net == {2: money(15), 3: money(16)}


def test_repeated_fact_key_within_a_source_is_quarantined(spark, scratch):
    tables = small_star_sources()
    extra = dict(tables["order_details"][0], order_id=14)
    tables["orders"].append(dict(tables["orders"][0], order_id=14))
    tables["order_details"].append(extra)
    root = write_sources(spark, os.path.join(scratch, "src"), tables)
    load = facts.fact_orders_load(spark, root, facts.build_dimensions(spark, root))
    reasons = [r.reason for r in load.quarantine.collect()]
    assert reasons.count("key_repeat") == 2
    # With oltp1's copies quarantined, oltp2's row is inserted whole.
    rows = {r.product_key: (r.order_id, r.quantity) for r in load.table.collect()}
    assert rows[2] == (20, 9)


def test_reload_is_idempotent(spark, star_root):
    a = dims.load_dim_products(spark, star_root)
    b = dims.load_dim_products(spark, star_root)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_build_publish_and_rerun(spark, star_root, scratch):
    wh = os.path.join(scratch, "wh")
    first = {tuple(r) for r in build_warehouse(spark, star_root, wh).collect()}
    b1 = published_build(spark, wh)
    facts1 = read_table(spark, wh, "fact_orders")
    second = {tuple(r) for r in build_warehouse(spark, star_root, wh).collect()}
    assert first == second and published_build(spark, wh) != b1
    facts2 = read_table(spark, wh, "fact_orders")
    assert facts1.exceptAll(facts2).count() == 0 and facts2.exceptAll(facts1).count() == 0
    assert {r.reason for r in read_table(spark, wh, "quarantine").collect()} == set()


def test_failing_check_publishes_nothing(spark, scratch):
    tables = small_star_sources()
    tables["customers"].append({"customer_id": "TOOLONG", "source_db": "oltp1", "company_name": "Wide",
                                "extracted_at": tables["customers"][0]["extracted_at"]})
    root = write_sources(spark, os.path.join(scratch, "src"), tables)
    wh = os.path.join(scratch, "wh")
    with pytest.raises(StarCheckFailed):
        build_warehouse(spark, root, wh)
    assert published_build(spark, wh) is None


def test_resume_after_stop_equals_clean_build(spark, star_root, scratch):
    clean_wh, wh = os.path.join(scratch, "clean"), os.path.join(scratch, "wh")
    clean = {tuple(r) for r in build_warehouse(spark, star_root, clean_wh).collect()}
    with pytest.raises(BuildStopped):
        build_warehouse(spark, star_root, wh, until="dim_customers")
    assert published_build(spark, wh) is None
    resumed = {tuple(r) for r in resume_warehouse_build(spark, star_root, wh).collect()}
    assert resumed == clean
    for t in ("dim_products", "dim_customers", "dim_suppliers", "fact_orders"):
        a, b = read_table(spark, clean_wh, t), read_table(spark, wh, t)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, t


def test_incremental_keeps_existing_keys(spark, sf001):
    inc = dims.incremental_dim_customers(spark, sf001)
    full = dims.load_dim_customers(spark, sf001)
    assert inc.count() == full.count()
    keys = inc.agg(F.min("customer_key"), F.max("customer_key"), F.count_distinct("customer_key")).first()
    assert tuple(keys) == (1, inc.count(), inc.count())


def test_incremental_load_rewrites_only_touched_years(spark, sf0001, scratch):
    from starmart.plans.warehouse import fact_years, incremental_warehouse_load

    wh = os.path.join(scratch, "wh")
    cutoff = "2025-01-03 00:00:00"
    build_warehouse(spark, sf0001, wh, as_of=cutoff)
    base = published_build(spark, wh)
    base_facts = read_table(spark, wh, "fact_orders")
    base_customers = read_table(spark, wh, "dim_customers").select("customer_id", "customer_key")
    report = {r.table_name: r.row_counts for r in incremental_warehouse_load(spark, sf0001, wh, since=cutoff).collect()}
    new = published_build(spark, wh)
    assert new != base and len(report) == 12
    years = fact_years(spark, wh, new)
    shared = [y for y, holder in years if holder == base]
    rewritten = [y for y, holder in years if holder == new]
    assert rewritten, "the window's late lines touch some order years"
    # Untouched years are the base build's own files, unchanged.
    year = (F.col("order_date_key") / 10000).cast("int")
    after = read_table(spark, wh, "fact_orders")
    for df_a, df_b in ((base_facts.filter(year.isin(shared)), after.filter(year.isin(shared))),):
        assert df_a.exceptAll(df_b).count() == 0 and df_b.exceptAll(df_a).count() == 0
    # Existing customers keep their keys; facts never shrink.
    kept = read_table(spark, wh, "dim_customers").select("customer_id", "customer_key")
    assert base_customers.exceptAll(kept).count() == 0
    assert after.count() >= base_facts.count()


def _facts(spark, warehouse):
    """Facts by business keys: numbers of late members differ between builds."""
    facts = read_table(spark, warehouse, "fact_orders")
    for dim in ("product", "customer"):
        table = read_table(spark, warehouse, f"dim_{dim}s").select(f"{dim}_key", f"{dim}_id")
        facts = facts.join(table, f"{dim}_key")
    return sorted(tuple(r) for r in facts.select("product_id", "customer_id", "order_date_key", "order_id", "total_price").collect())


def test_incremental_load_takes_late_headers_and_repeats_as_a_full_load(spark, scratch):
    from starmart.plans.warehouse import incremental_warehouse_load

    tables, later = small_star_sources(), d("2025-01-05 00:00:00")
    next(o for o in tables["orders"] if o["order_id"] == 11)["extracted_at"] = later  # its line came before
    again = next(o for o in tables["orders"] if o["order_id"] == 10)
    line = next(x for x in tables["order_details"] if x["order_id"] == 10)
    tables["orders"].append(again | {"order_id": 15, "extracted_at": later})  # repeats the fact key of order 10
    tables["order_details"].append(line | {"order_id": 15, "extracted_at": later})
    root = write_sources(spark, os.path.join(scratch, "src"), tables)
    full, wh, cutoff = os.path.join(scratch, "full"), os.path.join(scratch, "wh"), "2025-01-03 00:00:00"
    build_warehouse(spark, root, full)
    build_warehouse(spark, root, wh, as_of=cutoff)
    before = _facts(spark, wh)
    incremental_warehouse_load(spark, root, wh, since=cutoff)
    assert _facts(spark, wh) == _facts(spark, full) != before


def test_resume_finishes_only_a_build_of_the_same_extracts(spark, scratch):
    tables = small_star_sources()
    tables["order_details"][0]["extracted_at"] = d("2025-01-05 00:00:00")
    root = write_sources(spark, os.path.join(scratch, "src"), tables)
    clean, wh, cutoff = os.path.join(scratch, "clean"), os.path.join(scratch, "wh"), "2025-01-03 00:00:00"
    build_warehouse(spark, root, clean, as_of=cutoff)
    with pytest.raises(BuildStopped):
        build_warehouse(spark, root, wh, until="dim_customers", as_of=cutoff)
    resume_warehouse_build(spark, root, wh, as_of=cutoff)
    assert _facts(spark, wh) == _facts(spark, clean)
    resume_warehouse_build(spark, root, wh)
    assert _facts(spark, wh) != _facts(spark, clean)


def test_analytics_over_published_warehouse_equal_rebuilt(spark, star_root, scratch):
    from starmart.plans import analytics

    wh = os.path.join(scratch, "wh")
    build_warehouse(spark, star_root, wh)
    for query in (analytics.monthly_revenue_by_category, analytics.customer_order_history,
                  analytics.star_constraint_check):
        published = query(spark, star_root, warehouse=wh)
        rebuilt = query(spark, star_root)
        assert published.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(published).count() == 0


def test_merge_moves_only_columns_that_are_read(spark):
    names = facts.STAGED_COLUMNS
    staged = spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in zip(names, [
        "string", *["int"] * 6, "long", "decimal(19,4)", "int", "float", "decimal(19,4)", "string", "string"])))
    plan = facts.merge_staged(staged).select("total_price")._jdf.queryExecution().optimizedPlan().toString()
    assert "max(" in plan and "shipper_company" not in plan.split("Aggregate", 1)[1].split("\n")[0] and "unit_price" not in plan.split("\n")[1]


def test_facts_are_merged_where_their_lines_met_their_products(spark):
    columns = "source_db string, product_id long, customer_key int, order_date_key int, order_id long"
    lines = spark.createDataFrame([("oltp1", 1, 5, 19970101, 10), ("oltp2", 1, 5, 19970101, 20), ("oltp1", 2, 5, 19970101, 11),
                                   ("oltp2", 2, 5, 19970101, 21), ("oltp1", 3, 5, 19970101, 12)], columns)
    products = spark.createDataFrame([("oltp1", 1, 71, 91), ("oltp2", 1, 71, 92), ("oltp2", 2, 72, 93)],
                                     "source_db string, product_id long, product_key int, supplier_key int")
    rest = {"required_date_key": "int", "shipped_date_key": "int", "unit_price": "decimal(19,4)", "discount": "float",
            "total_price": "decimal(19,4)", "shipper_company": "string"}
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        staged = facts.with_products(lines, products).withColumns({c: F.lit(None).cast(t) for c, t in rest.items()})
        merged = facts.merge_staged(staged.withColumn("quantity", F.lit(1)).withColumn("shipper_phone", F.lit("1")))
        plan = merged._jdf.queryExecution().executedPlan().toString()
        found = {(r.product_key, r.supplier_key, r.order_id) for r in merged.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # A source adds nothing to products that it doesn't list itself; lines are moved once.
    assert found == {(71, 91, 20), (72, 93, 21)}
    assert "hashpartitioning(_product" in plan and "hashpartitioning(product_key" not in plan
