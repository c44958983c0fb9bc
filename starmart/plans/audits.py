"""Audits of the raw extracts: what the loads will meet before they run.

Every audit is one or two aggregations over the extracts. Counting queries aggregate in
two levels (first per distinct value, then per group) so that a hot key is folded by
map-side partial aggregation instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import month_start
from starmart.functions.keys import key_text, normalize_key, outside_smallint, text_length, too_wide
from starmart.plans.dims import PARTY_WIDTHS, products_with_categories as _products_with_categories
from starmart.session import scratch_path
from starmart.sources.extracts import distinct_lines, latest_rows, read_source
from starmart.spec import SOURCE_REQUIRED, SOURCE_SCHEMAS, SOURCES

ALL = None  # read every row, whatever its source_db


def _unpivot(df: DataFrame, ids: Sequence[str], columns: Sequence[str], name: str, value: str) -> DataFrame:
    return df.unpivot(list(ids), list(columns), name, value)


# ------------------------------------------------------------------ customer codes


def _customer_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every non-null raw customer code with the table it came from."""
    cust = read_source(spark, root, "customers", ALL).select("customer_id", F.lit("customers").alias("_t"))
    orders = read_source(spark, root, "orders", ALL).select("customer_id", F.lit("orders").alias("_t"))
    return cust.unionByName(orders).filter(F.col("customer_id").isNotNull())


def all_customer_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct customer code used in either source, ignoring case and trailing spaces."""
    return _customer_codes(spark, root).select(normalize_key("customer_id").alias("customer_id")).distinct()


def customer_key_variants(spark: SparkSession, root: str) -> DataFrame:
    """Customer codes spelled more than one way across customers and orders."""
    per_spelling = _customer_codes(spark, root).groupBy("customer_id", "_t").agg(F.count(F.lit(1)).alias("n"))
    grouped = per_spelling.groupBy(normalize_key("customer_id").alias("customer_key_text")).agg(
        F.sort_array(F.collect_set("customer_id")).alias("spellings"),
        F.sum(F.when(F.col("_t") == "customers", F.col("n")).otherwise(0)).cast("long").alias("customer_rows"),
        F.sum(F.when(F.col("_t") == "orders", F.col("n")).otherwise(0)).cast("long").alias("order_rows"),
    )
    return grouped.filter(F.size("spellings") >= 2)


def match_split_customers(spark: SparkSession, root: str, first: str = SOURCES[0], second: str = SOURCES[1]) -> DataFrame:
    """The second source's customers, each 'matched' to the first source or 'new'."""
    raw = read_source(spark, root, "customers", [first, second]).filter(F.col("customer_id").isNotNull())
    keys = raw.select(normalize_key("customer_id").alias("customer_id"),
                      (F.col("source_db") == first).alias("_in1"), (F.col("source_db") == second).alias("_in2"))
    flags = keys.groupBy("customer_id").agg(F.max("_in1").alias("_in1"), F.max("_in2").alias("_in2"))
    return flags.filter("_in2").select(
        "customer_id", F.when(F.col("_in1"), F.lit("matched")).otherwise(F.lit("new")).alias("status"))


# ------------------------------------------------------------------ current rows


def dedupe_latest_extract(spark: SparkSession, root: str) -> DataFrame:
    """One current row per product and source: the most recently extracted one."""
    raw = read_source(spark, root, "products", ALL)
    return latest_rows(raw, ["product_id", "source_db"]).select(*SOURCE_SCHEMAS["products"].names)


def products_with_categories(spark: SparkSession, root: str) -> DataFrame:
    """Each source's current products flattened with that same source's category."""
    return _products_with_categories(spark, root).select(
        "product_id", "source_db", "product_name", "supplier_id", "category_id", "unit_price", "discontinued",
        "category_name", "description", "picture")


def order_lines_with_headers(spark: SparkSession, root: str) -> DataFrame:
    """Each source's distinct order lines with that source's latest order header."""
    lines = distinct_lines(read_source(spark, root, "order_details", ALL))
    headers = latest_rows(read_source(spark, root, "orders", ALL), ["source_db", "order_id"])
    return lines.join(headers.drop("extracted_at"), ["source_db", "order_id"], "inner").select(
        "order_id", "source_db", "product_id", "unit_price", "quantity", "discount",
        normalize_key("customer_id").alias("customer_id"), "order_date", "required_date", "shipped_date",
        "ship_via")


def orders_without_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order headers with no order line in their own source."""
    headers = read_source(spark, root, "orders", ALL).groupBy("order_id", "source_db").agg(
        F.count(F.lit(1)).alias("header_rows"))
    lines = read_source(spark, root, "order_details", ALL).select("order_id", "source_db").distinct()
    return headers.join(lines, ["order_id", "source_db"], "left_anti")


# ------------------------------------------------------------------ keys and references


# Business-key column of each audited table; the key is compared as text.
_BUSINESS_KEY_COLUMNS = {
    "products": "product_id", "customers": "customer_id", "suppliers": "supplier_id", "orders": "order_id",
    "categories": "category_id", "shippers": "shipper_id",
}


def _business_keys() -> dict[str, Column]:
    """Key expression per table: decimal text, or the normalised code for customers."""
    return {t: normalize_key(c) if t == "customers" else key_text(c) for t, c in _BUSINESS_KEY_COLUMNS.items()}


def source_key_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Business keys held by more than one distinct row within one source."""
    out = None
    for table, key in _business_keys().items():
        raw = read_source(spark, root, table, ALL)
        per_row = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_key = per_row.groupBy("source_db", key.alias("business_key")).agg(
            F.sum("_n").cast("long").alias("row_count"), F.count(F.lit(1)).cast("long").alias("distinct_rows"))
        part = per_key.filter(F.col("distinct_rows") >= 2).select(
            F.lit(f"src_{table}").alias("table_name"), "source_db", "business_key", "row_count", "distinct_rows")
        out = part if out is None else out.unionByName(part)
    return out


def source_orphans(spark: SparkSession, root: str) -> DataFrame:
    """References inside one source that point at no row of that source.

    References and the keys they point at are folded together, each key once, so that nothing is sorted or joined.
    """
    refs = [
        ("product.category", "products", F.col("category_id"), "categories", F.col("category_id")),
        ("product.supplier", "products", F.col("supplier_id"), "suppliers", F.col("supplier_id")),
        ("order.customer", "orders", normalize_key("customer_id"), "customers", normalize_key("customer_id")),
        ("order.shipper", "orders", F.col("ship_via"), "shippers", F.col("shipper_id")),
        ("line.order", "order_details", F.col("order_id"), "orders", F.col("order_id")),
        ("line.product", "order_details", F.col("product_id"), "products", F.col("product_id")),
    ]
    out = None
    for name, table, ref, target, key in refs:
        pointing = read_source(spark, root, table, ALL).select("source_db", ref.alias("_key"), F.lit(1).alias("_refs"))
        # Rows without a source belong to none: no reference finds them.
        found = read_source(spark, root, target, ALL).filter(F.col("source_db").isNotNull()).select(
            "source_db", key.alias("_key"), F.lit(0).alias("_refs"))
        per_key = pointing.unionByName(found).filter(F.col("_key").isNotNull()).groupBy("source_db", "_key").agg(
            F.sum("_refs").alias("row_count"), F.min("_refs").alias("_least"))
        missing = per_key.filter(F.col("_least") == 1).select(
            F.lit(name).alias("reference"), "source_db", key_text("_key").alias("missing_key"), "row_count")
        out = missing if out is None else out.unionByName(missing)
    return out


def source_overlap_report(spark: SparkSession, root: str, first: str = SOURCES[0], second: str = SOURCES[1]) -> DataFrame:
    """Per entity, business keys held by the first source only, the second only, or both."""
    out = None
    for table, key in _business_keys().items():
        raw = read_source(spark, root, table, [first, second])
        flags = raw.select(key.alias("_key"), (F.col("source_db") == first).alias("_a"),
                           (F.col("source_db") == second).alias("_b")).filter(F.col("_key").isNotNull()) \
            .groupBy("_key").agg(F.max("_a").alias("_a"), F.max("_b").alias("_b"))
        counts = flags.agg(
            F.count_if(F.col("_a") & ~F.col("_b")).alias("only_oltp1"),
            F.count_if(~F.col("_a") & F.col("_b")).alias("only_oltp2"),
            F.count_if(F.col("_a") & F.col("_b")).alias("in_both"),
        ).select(F.lit(table).alias("entity"), *[F.col(c).cast("long") for c in ("only_oltp1", "only_oltp2", "in_both")])
        out = counts if out is None else out.unionByName(counts)
    return out


# ------------------------------------------------------------------ value checks


# Source columns feeding required warehouse columns.
REQUIRED_FEEDS: dict[str, tuple[str, ...]] = {
    "products": ("product_id", "product_name", "discontinued"),
    "categories": ("category_name",),
    "customers": ("customer_id", "company_name"),
    "suppliers": ("supplier_id", "company_name"),
    "shippers": ("company_name", "phone"),
    "orders": ("customer_id", "order_date", "ship_via"),
    "order_details": ("order_id", "product_id", "unit_price", "quantity", "discount"),
}


def required_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Nulls per source in source columns that feed required warehouse columns."""
    out = None
    for table, cols in REQUIRED_FEEDS.items():
        counts = read_source(spark, root, table, ALL).groupBy("source_db").agg(
            *[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in cols])
        part = _unpivot(counts, ["source_db"], cols, "column_name", "null_rows").select(
            F.lit(f"src_{table}").alias("table_name"), "column_name", "source_db", "null_rows")
        out = part if out is None else out.unionByName(part)
    return out


# Width of each text column a source feeds into the warehouse; None marks a smallint column.
DOMAIN_LIMITS: dict[str, dict[str, int | None]] = {
    "products": {"product_name": 40, "quantity_per_unit": 20, "units_in_stock": None, "units_on_order": None,
                 "reorder_level": None},
    "categories": {"category_name": 15},
    "customers": {"customer_id": 5, **PARTY_WIDTHS},
    "suppliers": dict(PARTY_WIDTHS),
    "shippers": {"company_name": 40, "phone": 24},
    "order_details": {"quantity": None},
}


def domain_violations(spark: SparkSession, root: str) -> DataFrame:
    """Source values too wide or too large for the warehouse column they feed."""
    out = None
    for table, limits in DOMAIN_LIMITS.items():
        aggs = []
        for c, w in limits.items():
            bad = too_wide(c, w) if w is not None else outside_smallint(c)
            length = text_length(c) if w is not None else F.lit(None).cast("int")
            aggs.append(F.struct(F.count_if(bad).cast("long").alias("violation_rows"),
                                 F.max(F.when(bad, length)).cast("int").alias("max_length")).alias(c))
        counts = read_source(spark, root, table, ALL).groupBy("source_db").agg(*aggs)
        part = _unpivot(counts, ["source_db"], list(limits), "column_name", "_v").select(
            F.lit(f"src_{table}").alias("table_name"), "column_name", "source_db",
            F.col("_v.violation_rows").alias("violation_rows"), F.col("_v.max_length").alias("max_length"))
        part = part.filter(F.col("violation_rows") > 0)
        out = part if out is None else out.unionByName(part)
    return out


# Key column of each table compared across sources.
_CONFLICT_KEYS = {"products": "product_id", "customers": "customer_id", "suppliers": "supplier_id"}


def attribute_conflicts(spark: SparkSession, root: str, first: str = SOURCES[0], second: str = SOURCES[1]) -> DataFrame:
    """Per column, shared keys on which the two sources' latest rows disagree (null-safe)."""
    out = None
    for table, key_name in _CONFLICT_KEYS.items():
        key = normalize_key(key_name) if table == "customers" else F.col(key_name)
        raw = read_source(spark, root, table, [first, second])
        latest = latest_rows(raw, ["source_db", key], key_names=["source_db", "_key"]).withColumn("_key", key)
        compared = [c for c in raw.columns if c not in (key_name, "source_db", "extracted_at")]
        a = latest.filter(F.col("source_db") == first).select("_key", *[F.col(c).alias(f"a_{c}") for c in compared])
        b = latest.filter(F.col("source_db") == second).select("_key", *[F.col(c).alias(f"b_{c}") for c in compared])
        both = a.join(b, "_key", "inner")
        counts = both.agg(F.count(F.lit(1)).cast("long").alias("_shared"),
                          *[F.count_if(~F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}"))).cast("long").alias(c)
                            for c in compared])
        part = _unpivot(counts, ["_shared"], compared, "column_name", "conflicting_keys").select(
            F.lit(f"src_{table}").alias("table_name"), "column_name", F.col("_shared").alias("shared_keys"),
            "conflicting_keys")
        out = part if out is None else out.unionByName(part)
    return out


# ------------------------------------------------------------------ prices and timing


def price_drift(spark: SparkSession, root: str) -> DataFrame:
    """Order-line prices against the source's current list price, per source and product."""
    lines = distinct_lines(read_source(spark, root, "order_details", ALL))
    listed = latest_rows(read_source(spark, root, "products", ALL).select(
        "source_db", "product_id", "unit_price", "extracted_at"), ["source_db", "product_id"]).select(
        "source_db", "product_id", F.col("unit_price").alias("_list"))
    # One row per price before the join, so that a product on many lines is no more work than others.
    prices = lines.groupBy("source_db", "product_id", "unit_price").agg(F.count(F.lit(1)).alias("_n"))
    joined = prices.join(listed, ["source_db", "product_id"], "inner")
    none = F.lit(0).cast("long")
    return joined.groupBy("source_db", "product_id").agg(
        F.sum("_n").alias("lines"),
        F.sum(F.when(F.col("unit_price") < F.col("_list"), F.col("_n")).otherwise(none)).alias("below_list"),
        F.sum(F.when(F.col("unit_price") > F.col("_list"), F.col("_n")).otherwise(none)).alias("above_list"),
        F.min("unit_price").alias("min_unit_price"),
        F.max("unit_price").alias("max_unit_price"),
    )


def product_extract_changes(spark: SparkSession, root: str) -> DataFrame:
    """Price and stock movement between a product's first and latest extract in one source."""
    raw = read_source(spark, root, "products", ALL)
    snap = F.struct("extracted_at", "unit_price", "units_in_stock")
    grouped = raw.groupBy("product_id", "source_db").agg(
        F.min(snap).alias("_first"), F.max(snap).alias("_latest"),
        F.count_distinct("extracted_at").alias("_extracts"))
    return grouped.filter(F.col("_extracts") >= 2).select(
        "product_id", "source_db",
        F.col("_first.extracted_at").alias("first_extracted_at"),
        F.col("_latest.extracted_at").alias("latest_extracted_at"),
        F.col("_first.unit_price").alias("first_unit_price"),
        F.col("_latest.unit_price").alias("latest_unit_price"),
        (F.col("_latest.unit_price") - F.col("_first.unit_price")).cast("decimal(20,4)").alias("price_change"),
        F.col("_first.units_in_stock").alias("first_units_in_stock"),
        F.col("_latest.units_in_stock").alias("latest_units_in_stock"),
    )


_DAY_US = 86_400_000_000


def _time_of_day(column: str) -> Column:
    """Microseconds since midnight."""
    return (F.hour(column) * 60 + F.minute(column)).cast("long") * 60_000_000 + (F.date_part(F.lit("SECOND"), column) * 1_000_000).cast("long")


def order_extract_latency(spark: SparkSession, root: str) -> DataFrame:
    """How late order headers reach the extract, per source and order month."""
    raw = read_source(spark, root, "orders", ALL).filter(F.col("order_date").isNotNull())
    # Days and times of day apart: a difference in microseconds would follow the session's clock changes.
    delay = (F.datediff("extracted_at", "order_date").cast("long") * _DAY_US
             + _time_of_day("extracted_at") - _time_of_day("order_date"))
    d = raw.select("source_db", month_start("order_date").alias("order_month"), delay.alias("_d"))
    return d.groupBy("source_db", "order_month").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if((F.col("_d") >= 0) & (F.col("_d") <= _DAY_US)).cast("long").alias("within_1_day"),
        F.count_if((F.col("_d") > _DAY_US) & (F.col("_d") <= 30 * _DAY_US)).cast("long").alias("within_30_days"),
        F.count_if(F.col("_d") > 30 * _DAY_US).cast("long").alias("later"),
        F.count_if(F.col("_d") < 0).cast("long").alias("negative"),
        F.floor(F.max("_d") / F.lit(_DAY_US)).cast("int").alias("max_delay_days"),
    )


def order_fulfilment_lag(spark: SparkSession, root: str) -> DataFrame:
    """Days from order to shipment per source and shipper, and how many shipped late."""
    latest = latest_rows(read_source(spark, root, "orders", ALL), ["source_db", "order_id"])
    shipped = latest.filter(F.col("order_date").isNotNull() & F.col("shipped_date").isNotNull())
    lag = F.datediff(F.col("shipped_date").cast("date"), F.col("order_date").cast("date"))
    late = F.col("required_date").isNotNull() & (F.col("shipped_date") > F.col("required_date"))
    return shipped.select("source_db", "ship_via", lag.alias("_lag"), late.alias("_late")).groupBy(
        "source_db", "ship_via").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.avg("_lag").cast("double").alias("avg_lag_days"),
        F.max("_lag").cast("int").alias("max_lag_days"),
        F.count_if("_late").cast("long").alias("late_orders"),
    )


# ------------------------------------------------------------------ landing


def _first_null(cols: Sequence[str]) -> Column:
    return F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])


def ingest_source_extracts(spark: SparkSession, root: str, landing: str | None = None) -> DataFrame:
    """Land every extract with its declared schema: exact repeats and rows missing required
    values are set aside; landed rows are partitioned by source; returns the counts.

    Rejected rows are written with the first required column found null and their number
    of copies. ``rows_read = rows_landed + rows_repeated + rows_rejected`` per table and source.
    """
    landing = (landing or scratch_path(spark, "landing")).rstrip("/")
    out = None
    for table, required in SOURCE_REQUIRED.items():
        raw = read_source(spark, root, table, ALL)
        grouped = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies")) \
            .withColumn("failed_column", _first_null(required))
        landed_path, rejected_path = f"{landing}/{table}", f"{landing}/_rejected/{table}"
        grouped.filter(F.col("failed_column").isNull()).select(*raw.columns) \
            .write.mode("overwrite").partitionBy("source_db").parquet(landed_path)
        grouped.filter(F.col("failed_column").isNotNull()).write.mode("overwrite").parquet(rejected_path)
        landed = spark.read.schema(raw.schema).parquet(landed_path).groupBy("source_db").agg(F.count(F.lit(1)).alias("landed"))
        rejected = spark.read.schema(grouped.schema).parquet(rejected_path).groupBy("source_db").agg(F.sum("copies").alias("rejected"))
        read = raw.groupBy("source_db").agg(F.count(F.lit(1)).alias("read"))
        zero = F.lit(0).cast("long")
        parts = (
            read.select("source_db", F.col("read").cast("long").alias("read"), zero.alias("landed"), zero.alias("rejected"))
            .unionByName(landed.select("source_db", zero.alias("read"), F.col("landed").cast("long").alias("landed"),
                                       zero.alias("rejected")))
            .unionByName(rejected.select("source_db", zero.alias("read"), zero.alias("landed"),
                                         F.col("rejected").cast("long").alias("rejected")))
        )
        counts = parts.groupBy("source_db").agg(F.sum("read").alias("r"), F.sum("landed").alias("l"),
                                                F.sum("rejected").alias("j"))
        part = counts.select(
            F.lit(f"src_{table}").alias("table_name"), "source_db", F.col("r").cast("long").alias("rows_read"),
            F.col("l").cast("long").alias("rows_landed"),
            (F.col("r") - F.col("l") - F.col("j")).cast("long").alias("rows_repeated"),
            F.col("j").cast("long").alias("rows_rejected"))
        out = part if out is None else out.unionByName(part)
    return out


# ------------------------------------------------------------------ updates


def update_where(spark: SparkSession, root: str) -> DataFrame:
    """Close out discontinued products in the current product extract.

    ``UPDATE SET units_in_stock = units_in_stock + units_on_order, units_on_order = 0,
    reorder_level = 0 WHERE discontinued``: stock on order is received into stock and
    reordering stops. Every right-hand side reads the old row, so the received quantity is
    the one on order before the update.
    """
    from starmart.operators.merge import update_where as assign

    current = latest_rows(read_source(spark, root, "products", ALL), ["source_db", "product_id"])
    return assign(current, {
        "units_in_stock": F.col("units_in_stock") + F.col("units_on_order"),
        "units_on_order": F.lit(0),
        "reorder_level": F.lit(0),
    }, where=F.col("discontinued")).select(*SOURCE_SCHEMAS["products"].names)
