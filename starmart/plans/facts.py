"""The fact load: stage order lines through the dimensions, quarantine, and merge the sources.

Plan shape (per run, all sources at once):

1. lines (exact replays removed) join their source's latest order header on
   ``(source_db, order_id)`` -- the one large shuffle join;
   before it, the headers get the customer key by normalised code and two calendar roles (fixed
   size, broadcast), so that lines are moved once for their order and carry keys only;
2. one product lookup, prepared on the small side by joining each source's latest product row
   to ``dim_products`` and ``dim_suppliers``; it moves the lines by product and by a part of the
   product that follows from customer and day (``PLACE``);
3. the source's shipper (bounded, broadcast);
4. one aggregation on the fact key (``merge_staged``) that counts each source's staged rows,
   keeps a key's row where its source staged it once and it can be stored, and merges the
   sources. Rows of one fact key already lie together by then and are not moved again; rows
   that were stored in between are, folded map-side.
   The per-row quarantine (``flag_staged``) is a side output for the build and the audits.

A hot product (on a tenth of all lines) is spread over ``PARTS`` tasks. Hot customers only meet
a dimension side with one row per key; adaptive execution splits such skewed partitions of a
sort-merge join, or broadcasts the dimension when it is small at run time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.keys import normalize_key, outside_smallint
from starmart.functions.money import line_total
from starmart.operators.calendar import build_dim_time
from starmart.operators.checks import with_key_count
from starmart.operators.joins import lookup_dates
from starmart.operators.publish import publish_table
from starmart.operators.merge import RANK, merge_sources, merge_upsert, rank_sources
from starmart.operators.quarantine import first_reason
from starmart.plans.dims import dim_customers_load, dim_products_load, dim_suppliers_load
from starmart.session import stored
from starmart.sources.extracts import distinct_lines, latest_rows, one_row_per, read_source
from starmart.spec import FACT_ORDERS, SOURCES

FACT_KEY = ["product_key", "customer_key", "order_date_key"]

STAGED_COLUMNS = [
    "source_db", "product_key", "customer_key", "supplier_key", "order_date_key", "required_date_key",
    "shipped_date_key", "order_id", "unit_price", "quantity", "discount", "total_price", "shipper_company",
    "shipper_phone",
]

#: Lines are moved to their products by these columns. Both follow from the fact key, so the merge finds its rows together.
PLACE = ["_product", "_part"]
#: Parts that the lines of one product are dealt to.
PARTS = 4


@dataclass
class Star:
    """The dimensions of one build, shared by the fact load and the queries over the star."""

    dim_time: DataFrame
    dim_products: DataFrame
    dim_customers: DataFrame
    dim_suppliers: DataFrame
    quarantine: DataFrame


def build_dimensions(spark: SparkSession, root: str, sources: Sequence[str] = SOURCES) -> Star:
    products = dim_products_load(spark, root, sources)
    customers = dim_customers_load(spark, root, sources)
    suppliers = dim_suppliers_load(spark, root, sources)
    quarantine = products.quarantine.unionByName(customers.quarantine).unionByName(suppliers.quarantine)
    return Star(build_dim_time(spark), products.table, customers.table, suppliers.table, quarantine)


def source_lines(spark: SparkSession, root: str, sources: Sequence[str] = SOURCES) -> DataFrame:
    """Distinct order lines of the given sources, hash-partitioned by their order.

    Partitioning on ``(source_db, order_id)`` before removing replays lets one exchange
    serve both the deduplication (a subset of its columns) and the join to the order
    headers, which are grouped on the same key.
    """
    lines = read_source(spark, root, "order_details", sources)
    return distinct_lines(lines.repartition("source_db", "order_id"))


def latest_orders(spark: SparkSession, root: str, sources: Sequence[str] = SOURCES) -> DataFrame:
    """Each order's most recently extracted header, per source."""
    return latest_rows(read_source(spark, root, "orders", sources), ["source_db", "order_id"])


def product_lookup(spark: SparkSession, root: str, star: Star, sources: Sequence[str] = SOURCES) -> DataFrame:
    """``(source_db, product_id) -> product_key, supplier_key`` for products the source still lists.

    The product must be in ``dim_products`` and in the source's latest product row, whose
    supplier must be in ``dim_suppliers``. Built on the dimension-sized side, so the line
    stream needs a single join for both keys.
    """
    latest = latest_rows(read_source(spark, root, "products", sources).select(
        "source_db", "product_id", "supplier_id", "extracted_at"), ["source_db", "product_id"])
    with_key = latest.join(star.dim_products.select("product_id", "product_key"), "product_id", "inner")
    sup = star.dim_suppliers.select(F.col("supplier_id").alias("_sid"), "supplier_key")
    return with_key.join(sup, F.col("supplier_id").cast("string") == F.col("_sid"), "inner").select(
        "source_db", "product_id", "product_key", "supplier_key")


def with_products(lines: DataFrame, products: DataFrame, sources: Sequence[str] = SOURCES) -> DataFrame:
    """Add ``product_key`` and ``supplier_key`` of the line's source, and ``PLACE``; lines of products it doesn't list are dropped.

    ``products`` (a ``product_lookup``) becomes one row per product and part for all sources, so that
    lines of different sources with the same fact key meet in one task.
    """
    suppliers = [F.max(F.when(F.col("source_db") == s, F.col("supplier_key"))).alias(f"_supplier{i}") for i, s in enumerate(sources)]
    listed = products.groupBy(F.col("product_id").alias("_product")).agg(F.max("product_key").alias("product_key"), *suppliers)
    listed = listed.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    placed = lines.withColumnRenamed("product_id", "_product").withColumn("_part", F.pmod(F.hash("customer_key", "order_date_key"), F.lit(PARTS)))
    own = F.coalesce(*[F.when(F.col("source_db") == s, F.col(f"_supplier{i}")) for i, s in enumerate(sources)])
    found = placed.join(listed, PLACE, "inner").withColumn("supplier_key", own)
    return found.filter(F.col("supplier_key").isNotNull()).drop(*[f"_supplier{i}" for i in range(len(sources))])


def shipper_lookup(spark: SparkSession, root: str, sources: Sequence[str] = SOURCES) -> DataFrame:
    shippers = one_row_per(read_source(spark, root, "shippers", sources), ["source_db", "shipper_id"])
    return shippers.select(
        "source_db", F.col("shipper_id").alias("ship_via"), F.col("company_name").alias("shipper_company"),
        F.col("phone").alias("shipper_phone"))


def stage_lines(spark: SparkSession, root: str, star: Star, sources: Sequence[str] = SOURCES,
                shipped_date_role: bool = False, net_total: bool = False, lines: DataFrame | None = None,
                orders: DataFrame | None = None) -> DataFrame:
    """Fact rows of every source before quarantine and merge (``STAGED_COLUMNS``).

    ``shipped_date_role`` fills ``shipped_date_key`` from an optional calendar lookup (a
    missing or off-calendar shipped date never drops a line); ``net_total`` stores the
    line value net of discount instead of the gross product. ``lines`` (distinct order
    lines) and ``orders`` (latest headers) replace the extracts under ``root`` when given;
    products and shippers are always read there.
    """
    return _placed_lines(spark, root, star, sources, shipped_date_role, net_total, lines, orders).select(STAGED_COLUMNS)


def _placed_lines(spark: SparkSession, root: str, star: Star, sources: Sequence[str], shipped_date_role: bool, net_total: bool,
                  lines: DataFrame | None, orders: DataFrame | None) -> DataFrame:
    """``stage_lines`` with the columns of ``PLACE``."""
    lines = (lines if lines is not None else source_lines(spark, root, sources)).drop("extracted_at")
    orders = (orders if orders is not None else latest_orders(spark, root, sources)).select(
        "source_db", "order_id", normalize_key("customer_id").alias("_cust"), "order_date", "required_date",
        "shipped_date", "ship_via")
    roles = {"order_date": "order_date_key", "required_date": "required_date_key"}
    optional = []
    if shipped_date_role:
        roles["shipped_date"] = "shipped_date_key"
        optional.append("shipped_date")
    headers = lookup_dates(orders, star.dim_time, roles, optional=optional)
    cust = star.dim_customers.select(F.col("customer_id").alias("_cust"), "customer_key")
    headers = headers.join(cust, "_cust", "inner").select("source_db", "order_id", "customer_key", "ship_via", *roles.values())
    staged = lines.join(headers, ["source_db", "order_id"], "inner")
    staged = with_products(staged, product_lookup(spark, root, star, sources), sources)
    staged = staged.join(shipper_lookup(spark, root, sources), ["source_db", "ship_via"], "inner")
    if not shipped_date_role:
        staged = staged.withColumn("shipped_date_key", F.lit(None).cast("int"))
    total = line_total("unit_price", "quantity", "discount" if net_total else None)
    return staged.select(
        "source_db", "product_key", "customer_key", "supplier_key", "order_date_key", "required_date_key",
        F.col("shipped_date_key").cast("int").alias("shipped_date_key"), "order_id", "unit_price", "quantity",
        "discount", total.alias("total_price"), "shipper_company", "shipper_phone", *PLACE)


def flag_staged(staged: DataFrame) -> DataFrame:
    """Add ``_reason``: quantity that cannot be stored, no shipper phone, or a merge key that
    repeats among the source's staged rows (all of them, however the other checks went).

    The repeat count is pre-aggregated and joined back (``with_key_count``), so one merge
    key holding a large share of the lines does not land whole in one task; every row of
    such a key is quarantined, and the merge only ever sees keys staged once per source.
    """
    own = staged.withColumn("_own", first_reason([
        ("quantity_out_of_range", outside_smallint("quantity")),
        ("no_shipper_phone", F.col("shipper_phone").isNull()),
    ]))
    counted = with_key_count(own, ["source_db", *FACT_KEY], "_repeats")
    return counted.withColumn("_reason", F.coalesce("_own", first_reason([("key_repeat", F.col("_repeats") > 1)]))).drop("_repeats", "_own")


def merge_facts(good: DataFrame, sources: Sequence[str] = SOURCES, target: DataFrame | None = None) -> DataFrame:
    """Merge staged rows source by source on the fact key: only ``order_id`` is updated."""
    ranked = rank_sources(good, sources).drop("source_db")
    merged = merge_sources(ranked, FACT_KEY, ["order_id"], target=target)
    return merged.select(*[F.col(c.name).cast(c.dtype).alias(c.name) for c in FACT_ORDERS.columns])


@dataclass
class FactLoad:
    table: DataFrame
    quarantine: DataFrame
    flagged: DataFrame


def merge_staged(staged: DataFrame, sources: Sequence[str] = SOURCES, target: DataFrame | None = None) -> DataFrame:
    """The fact table straight from staged rows, in one aggregation on the fact key.

    Per key and source the aggregation keeps the number of staged rows and the largest value of
    each column, which is the row itself when there is one. Columns that a query doesn't read
    are not moved. A source contributes when it staged the key exactly once and that
    row can be stored (quantity within smallint, a shipper phone); every other column comes
    from the first contributing source, ``order_id`` from the last. This equals quarantining
    then merging source by source. Rows that still have the columns of ``PLACE`` lie together by fact
    key and are merged where they are; others are folded map-side and shuffled once, as partial
    aggregates. With a ``target``, the result is then merged into
    it: stored facts keep every column but ``order_id``.
    """
    ranks = list(range(1, len(sources) + 1))
    values = [c for c in FACT_ORDERS.names if c not in FACT_KEY]
    storable = ~outside_smallint("quantity") & F.col("shipper_phone").isNotNull()
    aggs = []
    for r, src in zip(ranks, sources):
        mine = F.col("source_db") == src
        aggs += [F.count_if(mine).alias(f"_n{r}"), F.bool_or(F.when(mine, storable)).alias(f"_ok{r}")]
        aggs += [F.max(F.when(mine, F.col(c))).alias(f"_{c}{r}") for c in values]
    per_key = staged.groupBy(*FACT_KEY, *[c for c in PLACE if c in staged.columns]).agg(*aggs)
    good = {r: (F.col(f"_n{r}") == 1) & F.col(f"_ok{r}") for r in ranks}

    def picked(column: str, order: Sequence[int]) -> Column:
        """The column's value in the first source of ``order`` that contributes, null or not."""
        choice = F.when(good[order[0]], F.col(f"_{column}{order[0]}"))
        for r in order[1:]:
            choice = choice.when(good[r], F.col(f"_{column}{r}"))
        return choice.alias(column)

    merged = per_key.filter(reduce(Column.__or__, good.values()))
    cols = [*FACT_KEY, *[picked(c, ranks[::-1] if c == "order_id" else ranks) for c in values]]
    facts = merged.select(*cols).select(*[F.col(c.name).cast(c.dtype).alias(c.name) for c in FACT_ORDERS.columns])
    return facts if target is None else merge_upsert(target, facts, FACT_KEY, ["order_id"]).select(FACT_ORDERS.names)


def quarantine_rows(flagged: DataFrame) -> DataFrame:
    """Flagged staged rows that were set aside, as ``table_name, source_db, row_key, reason``."""
    return flagged.filter(F.col("_reason").isNotNull()).select(
        F.lit("src_order_details").alias("table_name"), "source_db",
        F.concat_ws("|", *[F.col(c).cast("string") for c in (*FACT_KEY, "order_id")]).alias("row_key"),
        F.col("_reason").alias("reason"))


def facts_from_flagged(flagged: DataFrame, sources: Sequence[str] = SOURCES) -> FactLoad:
    """Split flagged staged rows into the merged fact table and the quarantine."""
    good = flagged.filter(F.col("_reason").isNull()).drop("_reason")
    return FactLoad(merge_facts(good, sources), quarantine_rows(flagged), flagged)


def facts_from_staged(staged: DataFrame, sources: Sequence[str] = SOURCES, target: DataFrame | None = None) -> FactLoad:
    """The merged fact table (one aggregation) and, lazily, the flagged rows and quarantine."""
    flagged = flag_staged(staged.drop(*PLACE))
    return FactLoad(merge_staged(staged, sources, target), quarantine_rows(flagged), flagged)


def fact_orders_load(spark: SparkSession, root: str, star: Star, sources: Sequence[str] = SOURCES,
                     shipped_date_role: bool = False, net_total: bool = False, lines: DataFrame | None = None,
                     orders: DataFrame | None = None, target: DataFrame | None = None) -> FactLoad:
    """Stage order lines and merge them, into the stored facts ``target`` if given."""
    staged = _placed_lines(spark, root, star, sources, shipped_date_role, net_total, lines, orders)
    return facts_from_staged(staged, sources, target)


def load_fact_orders(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Load order lines of both sources through the dimensions; store the facts by order year, check and return them.

    The staged rows are stored once and feed both the facts and the quarantine.
    """
    star = build_dimensions(spark, root)
    load = facts_from_staged(stored(stage_lines(spark, root, star), "staged-facts"))
    dims = {"dim_time": star.dim_time, "dim_products": star.dim_products, "dim_customers": star.dim_customers,
            "dim_suppliers": star.dim_suppliers}
    by_year = load.table.withColumn("order_year", (F.col("order_date_key") / 10000).cast("int"))
    return publish_table(by_year, load.quarantine, FACT_ORDERS, folder, dims, ["order_year"])


def fact_orders_with_shipped_date(spark: SparkSession, root: str) -> DataFrame:
    """The fact load with ``shipped_date_key`` filled from an optional calendar lookup."""
    return fact_orders_load(spark, root, build_dimensions(spark, root), shipped_date_role=True).table


def fact_net_totals(spark: SparkSession, root: str) -> DataFrame:
    """The fact load storing line value net of discount, rounded once to 4 places."""
    return fact_orders_load(spark, root, build_dimensions(spark, root), net_total=True).table


def stage_fact_rows(spark: SparkSession, root: str) -> DataFrame:
    """Staged fact rows of every source, before quarantine and merge."""
    return stage_lines(spark, root, build_dimensions(spark, root))


__all__ = ["FACT_KEY", "RANK", "STAGED_COLUMNS", "FactLoad", "Star", "build_dimensions", "fact_orders_load",
           "load_fact_orders", "merge_facts", "stage_fact_rows"]
