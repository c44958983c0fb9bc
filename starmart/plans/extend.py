"""Bringing a further source into a warehouse that was built without it.

The stored tables are merged with the new source's rows, not rebuilt. What the source adds can complete order lines
of earlier sources, which had been left out for want of their product, customer or supplier. These lines are
found by what is new in the lookups and staged together with the new source's own.

All lines of one fact key share their product and customer, so they were either all staged before or none was: a stored
fact never has to be taken back.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.keys import normalize_key
from starmart.operators.compare import ADDED, CHANGED, keyed_difference
from starmart.plans.dims import dim_customers_load, dim_products_load, dim_suppliers_load
from starmart.plans.facts import Star, facts_from_staged, latest_orders, product_lookup, source_lines, stage_lines
from starmart.plans.warehouse import (STEPS, build_path, build_warehouse, fact_years, publish_build, published_build, read_table,
                                      record_fact_years, write_table, year_of_key)
from starmart.session import scratch_path
from starmart.spec import SOURCES, SPECS

LOADERS = {"dim_products": dim_products_load, "dim_customers": dim_customers_load, "dim_suppliers": dim_suppliers_load}


def completed_lines(spark: SparkSession, root: str, sources: Sequence[str], before: Star, now: Star) -> DataFrame:
    """Order lines of ``sources`` whose product (with its supplier) or customer is in the dimensions ``now`` but was not ``before``."""
    key = ["source_db", "product_id"]
    products = product_lookup(spark, root, now, sources).join(product_lookup(spark, root, before, sources), key, "left_anti").select(*key)
    customers = now.dim_customers.join(before.dim_customers, "customer_id", "left_anti").select("customer_id")
    orders = latest_orders(spark, root, sources).select("source_db", "order_id", normalize_key("customer_id").alias("customer_id"))
    orders = orders.join(customers, "customer_id", "left_semi").select("source_db", "order_id")
    lines = source_lines(spark, root, sources)
    return lines.join(products, key, "left_semi").unionByName(
        lines.join(products, key, "left_anti").join(orders, ["source_db", "order_id"], "left_semi"))


def merge_source(spark: SparkSession, root: str, warehouse: str, source: str, earlier: Sequence[str]) -> DataFrame:
    """Merge ``source`` into the warehouse published from the ``earlier`` sources, publish the result and report the changes.

    Stored rows keep their surrogate keys and every value but the update column; new rows are numbered on. Only the order years that get
    lines are written anew. Every table then equals what a build from all sources at once publishes, and merging the same
    source again changes nothing. A table that breaks a rule raises ``StarCheckFailed``, and readers keep the earlier warehouse.
    """
    base = published_build(spark, warehouse)
    if base is None:
        raise FileNotFoundError(f"nothing published under {warehouse} to merge into")
    build_id, sources = uuid.uuid4().hex, [*earlier, source]
    set_aside = spark.read.parquet(build_path(warehouse, base, "quarantine")).filter(F.col("source_db") != source)

    def store_quarantine(step: str, rows: DataFrame) -> None:
        kept = set_aside.filter(F.col("step") == step).select(rows.columns)
        write_table(kept.unionByName(rows), f"{build_path(warehouse, build_id, 'quarantine')}/step={step}")

    write_table(read_table(spark, warehouse, "dim_time", base), build_path(warehouse, build_id, "dim_time"))
    for step, loader in LOADERS.items():
        loaded = loader(spark, root, [source], target=read_table(spark, warehouse, step, base))
        store_quarantine(step, loaded.quarantine)
        write_table(loaded.table, build_path(warehouse, build_id, step))
    before, now = (Star(*(read_table(spark, warehouse, t, build) for t in STEPS[:4]), quarantine=None) for build in (base, build_id))

    lines = source_lines(spark, root, [source]).unionByName(completed_lines(spark, root, earlier, before, now))
    staged_path = build_path(warehouse, build_id, "staged_facts")
    write_table(stage_lines(spark, root, now, sources, lines=lines), staged_path)
    staged = spark.read.parquet(staged_path)
    years = sorted(row["year"] for row in staged.select(year_of_key().alias("year")).distinct().collect())
    loaded = facts_from_staged(staged, sources, target=read_table(spark, warehouse, "fact_orders", base, years))
    store_quarantine("fact_orders", loaded.quarantine)
    write_table(loaded.table.withColumn("order_year", year_of_key()), build_path(warehouse, build_id, "fact_orders"), ["order_year"])
    record_fact_years(spark, warehouse, build_id, {y: holder for y, holder in fact_years(spark, warehouse, base) if y not in years})
    publish_build(spark, warehouse, build_id, years)
    return changed_rows(spark, warehouse, base, build_id)


def changed_rows(spark: SparkSession, warehouse: str, before: str, after: str) -> DataFrame:
    """Per dimension and fact table: rows in the earlier build, rows with a new key, rows with another value, and rows in the later build.

    Order years that both builds share are counted but not compared.
    """
    holders = [dict(fact_years(spark, warehouse, build)) for build in (before, after)]
    years = [y for y in holders[0].keys() | holders[1].keys() if holders[0].get(y) != holders[1].get(y)]
    reports = []
    for table in STEPS[1:]:
        spec, only = SPECS[table], years if table == "fact_orders" else None
        old, new = (read_table(spark, warehouse, table, build, only) for build in (before, after))
        changes = keyed_difference(old, new, spec.primary_key, spec.names).agg(*[F.count_if(F.col("change") == c).alias(c) for c in (ADDED, CHANGED)])
        rows = read_table(spark, warehouse, table, before).agg(F.count("*").alias("before"))
        total = read_table(spark, warehouse, table, after).agg(F.count("*").alias("after"))
        reports.append((table, rows.first()[0], *changes.first(), total.first()[0]))
    return spark.createDataFrame(reports, "table_name string, rows_before long, rows_inserted long, rows_updated long, rows_after long")


def add_source_to_warehouse(spark: SparkSession, root: str, warehouse: str | None = None, source: str = SOURCES[-1],
                            earlier: Sequence[str] = SOURCES[:-1]) -> DataFrame:
    """Bring a source into the warehouse built from the ``earlier`` ones, which is first published if there is none yet.

    Returns one row per table with its rows before and after, those inserted and those updated.
    """
    warehouse = warehouse or scratch_path(spark, "extended-warehouse")
    if published_build(spark, warehouse) is None:
        build_warehouse(spark, root, warehouse, earlier)
    return merge_source(spark, root, warehouse, source, earlier)
