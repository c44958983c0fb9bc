"""Queries over the consolidated star and over the fact load's own bookkeeping.

Every query over the star runs on a published warehouse when given its path
(``warehouse=...``), and otherwise rebuilds the star from the extracts with the same
operators as the load, so the numbers are those the warehouse would publish. Revenue is the gross ``total_price`` unless
stated. Aggregations are keyed by dimension or calendar columns and fold map-side; ranks
over unbounded groups use ``rank_within``; only aggregates of bounded size (a year list, one
total) are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.keys import normalize_key, outside_smallint
from starmart.functions.money import exact_sum, line_total
from starmart.operators.checks import check_table, with_key_count
from starmart.operators.joins import lookup_dates
from starmart.operators.ranking import rank_within
from starmart.plans.facts import (
    FACT_KEY, Star, build_dimensions, fact_orders_load, latest_orders, shipper_lookup, source_lines, stage_lines,
)
from starmart.session import stored
from starmart.sources.extracts import latest_rows, read_source
from starmart.spec import DIM_CUSTOMERS, DIM_PRODUCTS, DIM_SUPPLIERS, DIM_TIME, FACT_ORDERS, SOURCES


def _star_and_facts(spark: SparkSession, root: str, warehouse: str | None = None) -> tuple[Star, DataFrame]:
    """The star to query: the published tables of ``warehouse`` when given, else the star
    rebuilt from the extracts under ``root`` with the load's own operators."""
    if warehouse is not None:
        from starmart.plans.warehouse import read_table

        dims = [read_table(spark, warehouse, t) for t in ("dim_time", "dim_products", "dim_customers", "dim_suppliers")]
        return Star(*dims, quarantine=None), read_table(spark, warehouse, "fact_orders")
    star = build_dimensions(spark, root)
    return star, fact_orders_load(spark, root, star).table


def _year(col: str = "order_date_key"):
    return (F.col(col) / 10000).cast("int")


def _month(col: str = "order_date_key"):
    return ((F.col(col) / 100).cast("int") % 100).cast("int")


def monthly_revenue_by_category(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Revenue, quantity and fact rows per calendar month and product category."""
    star, facts = _star_and_facts(spark, root, warehouse)
    cal = F.broadcast(star.dim_time.select(F.col("time_key").alias("order_date_key"), "year", "month_of_year"))
    joined = facts.join(star.dim_products.select("product_key", "category_name"), "product_key").join(cal, "order_date_key")
    return joined.groupBy(F.col("year").cast("int").alias("year"), F.col("month_of_year").cast("int").alias("month_of_year"),
                          "category_name").agg(
        exact_sum("total_price").alias("revenue"), F.sum("quantity").cast("long").alias("quantity"),
        F.count(F.lit(1)).cast("long").alias("fact_rows"))


def weekday_sales_profile(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Revenue, fact rows and orders per weekday name and quarter name of the calendar."""
    star, facts = _star_and_facts(spark, root, warehouse)
    cal = F.broadcast(star.dim_time.select(F.col("time_key").alias("order_date_key"), "day", "quarter_of_year"))
    return facts.join(cal, "order_date_key").groupBy("day", "quarter_of_year").agg(
        exact_sum("total_price").alias("revenue"), F.count(F.lit(1)).cast("long").alias("fact_rows"),
        F.count_distinct("order_id").cast("long").alias("orders"))


def top_customers_by_revenue(spark: SparkSession, root: str, k: int = 10, warehouse: str | None = None) -> DataFrame:
    """The ``k`` customers with the highest revenue in each calendar year (ties by customer_id)."""
    star, facts = _star_and_facts(spark, root, warehouse)
    cal = F.broadcast(star.dim_time.select(F.col("time_key").alias("order_date_key"), F.col("year").cast("int").alias("year")))
    per = facts.join(cal, "order_date_key").groupBy("year", "customer_key").agg(exact_sum("total_price").alias("revenue"))
    per = per.join(star.dim_customers.select("customer_key", "customer_id", "company_name"), "customer_key")
    # Spark keeps only the first k rows of a year in every partition before it shuffles them.
    best = Window.partitionBy("year").orderBy(F.col("revenue").desc(), F.col("customer_id").asc())
    ranked = per.withColumn("rank", F.row_number().over(best))
    return ranked.filter(F.col("rank") <= k).select("year", "rank", "customer_key", "customer_id", "company_name", "revenue")


def supplier_revenue_share(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Each supplier's revenue, fact rows and share of the total revenue."""
    star, facts = _star_and_facts(spark, root, warehouse)
    # Stored, so that the facts are not built again for the total.
    per = stored(facts.groupBy("supplier_key").agg(exact_sum("total_price").alias("revenue"),
                                                   F.count(F.lit(1)).cast("long").alias("fact_rows")), "supplier-revenue")
    # The grand total is one number; it reaches the driver and returns as a literal.
    total = per.agg(exact_sum("revenue").alias("t")).first()["t"]
    out = per.join(star.dim_suppliers.select("supplier_key", "supplier_id"), "supplier_key")
    share = (F.col("revenue").cast("double") / F.lit(float(total))) if total else F.lit(None).cast("double")
    return out.select("supplier_key", "supplier_id", "revenue", "fact_rows", share.alias("share"))


def shipper_monthly_volume(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Orders, fact rows and quantity per shipper name and calendar month."""
    _, facts = _star_and_facts(spark, root, warehouse)
    return facts.groupBy("shipper_company", _year().alias("year"), _month().alias("month_of_year")).agg(
        F.count_distinct("order_id").cast("long").alias("orders"), F.count(F.lit(1)).cast("long").alias("fact_rows"),
        F.sum("quantity").cast("long").alias("quantity"))


def customer_order_history(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Per customer: first and last order day, orders, fact rows and revenue."""
    star, facts = _star_and_facts(spark, root, warehouse)
    per = facts.groupBy("customer_key").agg(
        F.min("order_date_key").alias("first_order_date_key"), F.max("order_date_key").alias("last_order_date_key"),
        F.count_distinct("order_id").cast("long").alias("orders"), F.count(F.lit(1)).cast("long").alias("fact_rows"),
        exact_sum("total_price").alias("revenue"))
    return per.join(star.dim_customers.select("customer_key", "customer_id"), "customer_key").select(
        "customer_key", "customer_id", "first_order_date_key", "last_order_date_key", "orders", "fact_rows", "revenue")


def product_rank_in_category(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Every product with sales ranked by revenue within its category (ties share a rank)."""
    star, facts = _star_and_facts(spark, root, warehouse)
    per = facts.groupBy("product_key").agg(exact_sum("total_price").alias("revenue"))
    per = per.join(star.dim_products.select("product_key", "product_id", "category_name"), "product_key")
    ranked = rank_within(per, ["category_name"], [F.col("revenue").desc()], ["revenue"], ties="rank")
    return ranked.select("product_key", "product_id", "category_name", "revenue", "rank")


def year_over_year_revenue(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Revenue per year beside the previous year's revenue and the growth ratio."""
    _, facts = _star_and_facts(spark, root, warehouse)
    yearly = facts.groupBy(_year().alias("year")).agg(exact_sum("total_price").alias("revenue"))
    prev = yearly.select((F.col("year") + 1).alias("year"), F.col("revenue").alias("previous_revenue"))
    out = yearly.join(F.broadcast(prev), "year", "left")  # one row per calendar year
    growth = F.when(F.col("previous_revenue") != 0,
                    F.col("revenue").cast("double") / F.col("previous_revenue").cast("double") - 1)
    return out.select("year", "revenue", "previous_revenue", growth.alias("growth"))


def running_revenue_by_customer(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Daily revenue per customer and its running total over the customer's order days.

    A window partition holds one customer's order days: at most one row per calendar day.
    """
    _, facts = _star_and_facts(spark, root, warehouse)
    daily = facts.groupBy("customer_key", "order_date_key").agg(exact_sum("total_price").alias("day_revenue"))
    w = Window.partitionBy("customer_key").orderBy("order_date_key").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative_revenue", F.sum("day_revenue").over(w).cast("decimal(38,4)"))


def revenue_by_country(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Revenue, customers and orders per customer country (null is its own group)."""
    star, facts = _star_and_facts(spark, root, warehouse)
    joined = facts.join(star.dim_customers.select("customer_key", "country"), "customer_key")
    return joined.groupBy("country").agg(
        F.count_distinct("customer_key").cast("long").alias("customers"),
        F.count_distinct("order_id").cast("long").alias("orders"), exact_sum("total_price").alias("revenue"))


def discount_impact_by_year(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Gross revenue beside revenue net of discount per calendar year."""
    _, facts = _star_and_facts(spark, root, warehouse)
    net = line_total("unit_price", "quantity", "discount")
    yearly = facts.groupBy(_year().alias("year")).agg(exact_sum("total_price").alias("gross"), exact_sum(net).alias("net"))
    return yearly.withColumn("discount_given", (F.col("gross") - F.col("net")).cast("decimal(38,4)"))


# ------------------------------------------------------------------ load bookkeeping


def fact_source_lineage(spark: SparkSession, root: str, first: str = SOURCES[0], second: str = SOURCES[1]) -> DataFrame:
    """Which sources staged each fact row, and each source's order number for it."""
    star = build_dimensions(spark, root)
    good = fact_orders_load(spark, root, star).flagged.filter(F.col("_reason").isNull())
    per = good.groupBy(*FACT_KEY).agg(
        F.max(F.when(F.col("source_db") == first, F.col("order_id"))).alias("order_id_oltp1"),
        F.max(F.when(F.col("source_db") == second, F.col("order_id"))).alias("order_id_oltp2"))
    contributed = (F.when(F.col("order_id_oltp1").isNotNull() & F.col("order_id_oltp2").isNotNull(), F.lit("both"))
                   .when(F.col("order_id_oltp1").isNotNull(), F.lit(first)).otherwise(F.lit(second)))
    return per.select(*FACT_KEY, contributed.alias("contributed_by"), "order_id_oltp1", "order_id_oltp2")


def fact_merge_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows whose fact key repeats within one source."""
    staged = stage_lines(spark, root, build_dimensions(spark, root))
    grouped = staged.groupBy("source_db", *FACT_KEY).agg(
        F.count(F.lit(1)).cast("long").alias("staged_rows"), F.count_distinct("order_id").cast("long").alias("distinct_orders"),
        F.sum("quantity").cast("long").alias("total_quantity"))
    return grouped.filter(F.col("staged_rows") >= 2)


def revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per source: raw line value, what staging kept, and what quarantine set aside."""
    star = build_dimensions(spark, root)
    lines = source_lines(spark, root)
    flagged = fact_orders_load(spark, root, star).flagged
    value = line_total("unit_price", "quantity")
    zero_n, zero_v = F.lit(0).cast("long"), F.lit(0).cast("decimal(38,4)")
    raw = lines.groupBy("source_db").agg(F.count(F.lit(1)).cast("long").alias("lines"), exact_sum(value).alias("raw_total"))
    st = flagged.groupBy("source_db").agg(
        F.count(F.lit(1)).cast("long").alias("staged_lines"), exact_sum("total_price").alias("staged_total"),
        F.count_if(F.col("_reason").isNotNull()).cast("long").alias("quarantined_lines"),
        exact_sum(F.when(F.col("_reason").isNotNull(), F.col("total_price"))).alias("quarantined_total"))
    out = raw.join(st, "source_db", "left")
    return out.select(
        "source_db", "lines", "raw_total", F.coalesce("staged_lines", zero_n).alias("staged_lines"),
        F.coalesce("staged_total", zero_v).alias("staged_total"),
        F.coalesce("quarantined_lines", zero_n).alias("quarantined_lines"),
        F.coalesce("quarantined_total", zero_v).alias("quarantined_total"))


# Reasons a distinct order line does not become a fact row, in the order they are checked.
DROP_REASONS = (
    "no_order", "unknown_product", "unknown_supplier", "unknown_customer", "unknown_shipper",
    "order_date_not_in_calendar", "required_date_not_in_calendar", "bad_quantity", "no_shipper_phone", "key_repeat",
)


def fact_drop_audit(spark: SparkSession, root: str, sources: Sequence[str] = SOURCES) -> DataFrame:
    """Per source, distinct order lines counted by the first reason they do not become facts."""
    star = build_dimensions(spark, root, sources)
    lines = source_lines(spark, root, sources).drop("extracted_at")
    orders = latest_orders(spark, root, sources).select(
        "source_db", "order_id", F.lit(True).alias("_has_order"), normalize_key("customer_id").alias("_cust"),
        "order_date", "required_date", "ship_via")
    t = lines.join(orders, ["source_db", "order_id"], "left")
    t = t.join(star.dim_products.select("product_id", "product_key"), "product_id", "left")
    prod = latest_rows(read_source(spark, root, "products", sources).select(
        "source_db", "product_id", "supplier_id", "extracted_at"), ["source_db", "product_id"]).select(
        "source_db", "product_id", "supplier_id", F.lit(True).alias("_has_product"))
    t = t.join(prod, ["source_db", "product_id"], "left")
    sup = star.dim_suppliers.select(F.col("supplier_id").alias("_sid"), "supplier_key")
    t = t.join(sup, F.col("supplier_id").cast("string") == F.col("_sid"), "left")
    t = t.join(star.dim_customers.select(F.col("customer_id").alias("_cust"), "customer_key"), "_cust", "left")
    t = t.join(shipper_lookup(spark, root, sources).withColumn("_has_shipper", F.lit(True)), ["source_db", "ship_via"], "left")
    t = lookup_dates(t, star.dim_time, {"order_date": "order_date_key", "required_date": "required_date_key"},
                     optional=["order_date", "required_date"])
    pre = F.coalesce(
        F.when(F.col("_has_order").isNull(), F.lit("no_order")),
        F.when(F.col("product_key").isNull() | F.col("_has_product").isNull(), F.lit("unknown_product")),
        F.when(F.col("supplier_key").isNull(), F.lit("unknown_supplier")),
        F.when(F.col("customer_key").isNull(), F.lit("unknown_customer")),
        F.when(F.col("_has_shipper").isNull(), F.lit("unknown_shipper")),
        F.when(F.col("order_date_key").isNull(), F.lit("order_date_not_in_calendar")),
        F.when(F.col("required_date_key").isNull(), F.lit("required_date_not_in_calendar")),
    )
    t = t.withColumn("_pre", pre)
    # Among staged lines (those passing every lookup) the merge key is counted per source.
    t = with_key_count(t, ["source_db", *FACT_KEY], "_repeats", where=F.col("_pre").isNull())
    t = t.withColumn("_repeats", F.when(F.col("_pre").isNull(), F.col("_repeats")))
    reason = F.coalesce(
        F.col("_pre"),
        F.when(outside_smallint("quantity"), F.lit("bad_quantity")),
        F.when(F.col("shipper_phone").isNull(), F.lit("no_shipper_phone")),
        F.when(F.col("_repeats") > 1, F.lit("key_repeat")),
        F.lit("staged"),
    )
    return t.groupBy("source_db", reason.alias("reason")).agg(F.count(F.lit(1)).cast("long").alias("lines"))


def star_constraint_check(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Every key, reference, not-null and width violation of the star as the load builds it."""
    star, facts = _star_and_facts(spark, root, warehouse)
    if warehouse is None:  # each check reads the facts: build them once
        facts = stored(facts, "checked-facts")
    tables = {"dim_time": star.dim_time, "dim_products": star.dim_products, "dim_customers": star.dim_customers,
              "dim_suppliers": star.dim_suppliers, "fact_orders": facts}
    out = None
    for spec in (DIM_TIME, DIM_PRODUCTS, DIM_CUSTOMERS, DIM_SUPPLIERS, FACT_ORDERS):
        v = check_table(tables[spec.name], spec, tables)
        out = v if out is None else out.unionByName(v)
    return out
