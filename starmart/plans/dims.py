"""Dimension loads: products (with their categories), customers and suppliers.

Each load keeps the latest extract of every key per source, quarantines rows that do not fit
the warehouse columns, merges the sources in load order (the last source wins the one
update column, the first source every other column) and numbers the result densely: first
the keys the first source contributed, then those only later sources did, each group in
ascending business-key order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.keys import key_text, normalize_key, outside_smallint, too_wide
from starmart.operators.merge import merge_with_keys, rank_sources
from starmart.operators.publish import publish_table
from starmart.operators.quarantine import REASON, passed, quarantined, with_reason
from starmart.sources.extracts import latest_rows, one_row_per, read_source
from starmart.spec import DIM_CUSTOMERS, DIM_PRODUCTS, DIM_SUPPLIERS, SOURCES, TableSpec


@dataclass
class DimLoad:
    """A loaded dimension and the source rows it set aside."""

    table: DataFrame
    quarantine: DataFrame

    def publish(self, spec: TableSpec, folder: str | None = None) -> DataFrame:
        """Write, check and return the table (see ``operators.publish``)."""
        return publish_table(self.table, self.quarantine, spec, folder)


# Widths of the customer and supplier attribute columns checked before the merge.
PARTY_WIDTHS = {
    "company_name": 40, "contact_name": 30, "contact_title": 30, "address": 60, "city": 15,
    "region": 15, "postal_code": 10, "country": 15, "phone": 24, "fax": 24,
}

# Product columns checked before the merge: text widths, then smallint counts.
PRODUCT_WIDTHS = {"product_name": 40, "quantity_per_unit": 20, "category_name": 15}
PRODUCT_SMALLINTS = ("units_in_stock", "units_on_order", "reorder_level")


def _conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    return df.select(*[F.col(c.name).cast(c.dtype).alias(c.name) for c in spec.columns])


def _width_rules(widths: dict[str, int]) -> list:
    return [(f"{c}_too_long", too_wide(c, w)) for c, w in widths.items()]


def _required_rules(cols: Sequence[str]) -> list:
    return [(f"{c}_missing", F.col(c).isNull()) for c in cols]


# ---------------------------------------------------------------- products


def products_with_categories(spark: SparkSession, root: str, sources: Sequence[str] = SOURCES) -> DataFrame:
    """Each source's latest product rows flattened with that same source's category.

    Products with a null category, or one their own source does not have, drop out.
    """
    products = latest_rows(read_source(spark, root, "products", sources), ["source_db", "product_id"])
    categories = one_row_per(read_source(spark, root, "categories", sources), ["source_db", "category_id"])
    cats = categories.select("source_db", "category_id", "category_name", "description", "picture")
    return products.join(cats, ["source_db", "category_id"], "inner")


def stage_products(spark: SparkSession, root: str, sources: Sequence[str] = SOURCES) -> DataFrame:
    flat = products_with_categories(spark, root, sources)
    rules = (
        _width_rules(PRODUCT_WIDTHS)
        + [(f"{c}_out_of_range", outside_smallint(c)) for c in PRODUCT_SMALLINTS]
        + _required_rules(("product_name", "discontinued", "category_name"))
    )
    return with_reason(flat, rules)


def dim_products_load(spark: SparkSession, root: str, sources: Sequence[str] = SOURCES,
                      target: DataFrame | None = None) -> DimLoad:
    staged = stage_products(spark, root, sources)
    good = rank_sources(passed(staged), sources).select(
        "product_id", "_source_rank", "product_name", "quantity_per_unit", "unit_price", "units_in_stock",
        "units_on_order", "reorder_level", "discontinued", "category_name", "description", "picture")
    table = merge_with_keys(good, ["product_id"], ["product_name"], "product_key", ["product_id"], target=target)
    return DimLoad(_conform(table, DIM_PRODUCTS), quarantined(staged, "src_products", F.col("product_id")))


def load_dim_products(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Store and return the consolidated product dimension with dense surrogate keys; the last source wins the name."""
    return dim_products_load(spark, root).publish(DIM_PRODUCTS, folder)


# ---------------------------------------------------------------- customers


def latest_customers(spark: SparkSession, root: str, sources: Sequence[str] = SOURCES,
                     df: DataFrame | None = None) -> DataFrame:
    """Latest extract per normalised customer code and source; the code is stored normalised."""
    raw = df if df is not None else read_source(spark, root, "customers", sources)
    raw = raw.withColumn("customer_id", normalize_key("customer_id"))
    return latest_rows(raw, ["source_db", "customer_id"])


def stage_customers(spark: SparkSession, root: str, sources: Sequence[str] = SOURCES,
                    df: DataFrame | None = None) -> DataFrame:
    latest = latest_customers(spark, root, sources, df)
    return with_reason(latest, _width_rules(PARTY_WIDTHS) + _required_rules(("company_name",)))


_CUSTOMER_VALUES = ["company_name", "contact_name", "contact_title", "address", "city", "region", "postal_code",
                    "country", "phone", "fax"]


def dim_customers_load(spark: SparkSession, root: str, sources: Sequence[str] = SOURCES,
                       target: DataFrame | None = None, df: DataFrame | None = None,
                       update_cols: Sequence[str] = ("company_name",)) -> DimLoad:
    staged = stage_customers(spark, root, sources, df)
    good = rank_sources(passed(staged), sources).select("customer_id", "_source_rank", *_CUSTOMER_VALUES)
    table = merge_with_keys(good, ["customer_id"], list(update_cols), "customer_key", ["customer_id"],
                            target=target)
    return DimLoad(_conform(table, DIM_CUSTOMERS), quarantined(staged, "src_customers", F.col("customer_id")))


def load_dim_customers(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Store and return the consolidated customer dimension; codes match ignoring case and trailing spaces."""
    return dim_customers_load(spark, root).publish(DIM_CUSTOMERS, folder)


def insert_only_dim_customers(spark: SparkSession, root: str) -> DataFrame:
    """The customer dimension with an insert-only merge: the first source wins every column."""
    return dim_customers_load(spark, root, update_cols=()).table


# ---------------------------------------------------------------- suppliers


_SUPPLIER_VALUES = [*_CUSTOMER_VALUES, "homepage"]


def stage_suppliers(spark: SparkSession, root: str, sources: Sequence[str] = SOURCES) -> DataFrame:
    latest = latest_rows(read_source(spark, root, "suppliers", sources), ["source_db", "supplier_id"])
    return with_reason(latest, _width_rules(PARTY_WIDTHS) + _required_rules(("company_name",)))


def dim_suppliers_load(spark: SparkSession, root: str, sources: Sequence[str] = SOURCES,
                       target: DataFrame | None = None) -> DimLoad:
    staged = stage_suppliers(spark, root, sources)
    good = rank_sources(passed(staged), sources).select(
        key_text("supplier_id").alias("supplier_id"), "_source_rank", *_SUPPLIER_VALUES,
        F.col("supplier_id").alias("_numeric_id"))
    if target is not None:
        target = target.withColumn("_numeric_id", F.col("supplier_id").cast("long"))
    # Matched on the stored text id, new keys numbered in numeric id order.
    table = merge_with_keys(good, ["supplier_id"], ["company_name"], "supplier_key", ["_numeric_id"], target=target)
    return DimLoad(_conform(table, DIM_SUPPLIERS), quarantined(staged, "src_suppliers", F.col("supplier_id")))


def load_dim_suppliers(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Store and return the consolidated supplier dimension; ids are stored as decimal text."""
    return dim_suppliers_load(spark, root).publish(DIM_SUPPLIERS, folder)


# ---------------------------------------------------------------- incremental


def incremental_dim_customers(spark: SparkSession, root: str, cutoff: str = "2025-01-03 00:00:00") -> DataFrame:
    """Merge customer rows extracted at or after ``cutoff`` into a dimension built from earlier ones.

    Existing customers keep their surrogate key and values except company_name, which comes
    from the last source holding the customer; new customers are numbered on from the
    largest existing key.
    """
    raw = read_source(spark, root, "customers")
    ts = F.lit(cutoff).cast("timestamp_ntz")
    target = dim_customers_load(spark, root, df=raw.filter(F.col("extracted_at") < ts)).table
    later = raw.filter(F.col("extracted_at") >= ts)
    return dim_customers_load(spark, root, df=later, target=target).publish(DIM_CUSTOMERS)


__all__ = [
    "DimLoad", "REASON", "dim_customers_load", "dim_products_load", "dim_suppliers_load", "incremental_dim_customers",
    "insert_only_dim_customers", "latest_customers", "load_dim_customers", "load_dim_products", "load_dim_suppliers",
    "products_with_categories",
]
