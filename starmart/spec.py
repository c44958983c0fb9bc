"""Declared schemas of the source extracts and the warehouse tables.

Spark has no enforced ``NOT NULL``, ``nvarchar(n)`` or primary keys on Parquet tables, so each
warehouse table carries a ``TableSpec``: its Spark schema plus the keys, required columns
and text widths that the checks in ``starmart.operators.checks`` enforce before publishing.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The order-entry databases, in load order: later sources win the update columns of a merge.
SOURCES: tuple[str, ...] = ("oltp1", "oltp2")

# smallint range of the warehouse's count columns.
SMALLINT_MIN = -32768
SMALLINT_MAX = 32767

TS = T.TimestampNTZType()
MONEY = T.DecimalType(19, 4)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()

# Raw extracts: every row of both databases, tagged by source_db.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "categories": _schema(
        ("category_id", _L), ("source_db", _S), ("category_name", _S), ("description", _S),
        ("picture", T.BinaryType()),
    ),
    "shippers": _schema(("shipper_id", _L), ("source_db", _S), ("company_name", _S), ("phone", _S)),
    "suppliers": _schema(
        ("supplier_id", _L), ("source_db", _S), ("company_name", _S), ("contact_name", _S),
        ("contact_title", _S), ("address", _S), ("city", _S), ("region", _S), ("postal_code", _S),
        ("country", _S), ("phone", _S), ("fax", _S), ("homepage", _S), ("extracted_at", TS),
    ),
    "customers": _schema(
        ("customer_id", _S), ("source_db", _S), ("company_name", _S), ("contact_name", _S),
        ("contact_title", _S), ("address", _S), ("city", _S), ("region", _S), ("postal_code", _S),
        ("country", _S), ("phone", _S), ("fax", _S), ("extracted_at", TS),
    ),
    "products": _schema(
        ("product_id", _L), ("source_db", _S), ("product_name", _S), ("supplier_id", _L),
        ("category_id", _L), ("quantity_per_unit", _S), ("unit_price", MONEY),
        ("units_in_stock", _I), ("units_on_order", _I), ("reorder_level", _I),
        ("discontinued", T.BooleanType()), ("extracted_at", TS),
    ),
    "orders": _schema(
        ("order_id", _L), ("source_db", _S), ("customer_id", _S), ("order_date", TS),
        ("required_date", TS), ("shipped_date", TS), ("ship_via", _L), ("extracted_at", TS),
    ),
    "order_details": _schema(
        ("order_id", _L), ("source_db", _S), ("product_id", _L), ("unit_price", MONEY),
        ("quantity", _I), ("discount", T.FloatType()), ("extracted_at", TS),
    ),
}

# Business key of each source table.
SOURCE_KEYS: dict[str, tuple[str, ...]] = {
    "categories": ("category_id",),
    "shippers": ("shipper_id",),
    "suppliers": ("supplier_id",),
    "customers": ("customer_id",),
    "products": ("product_id",),
    "orders": ("order_id",),
    "order_details": ("order_id", "product_id"),
}

# Columns a source must fill for a row to be landed.
SOURCE_REQUIRED: dict[str, tuple[str, ...]] = {
    "categories": ("category_id", "source_db", "category_name"),
    "shippers": ("shipper_id", "source_db", "company_name"),
    "suppliers": ("supplier_id", "source_db", "company_name"),
    "customers": ("customer_id", "source_db", "company_name"),
    "products": ("product_id", "source_db", "product_name", "discontinued"),
    "orders": ("order_id", "source_db"),
    "order_details": ("order_id", "product_id", "source_db", "unit_price", "quantity", "discount"),
}


@dataclass(frozen=True)
class Col:
    name: str
    dtype: T.DataType
    required: bool = False
    width: int | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Col, ...]
    primary_key: tuple[str, ...]
    business_key: tuple[str, ...] = ()
    foreign_keys: tuple[tuple[str, str, str], ...] = ()  # (column, dimension, dimension key)
    partition_by: tuple[str, ...] = ()
    extra: dict = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    @property
    def widths(self) -> dict[str, int]:
        return {c.name: c.width for c in self.columns if c.width is not None}


def _party_columns() -> list[Col]:
    """Columns shared by the customer and supplier dimensions, with their text widths."""
    return [
        Col("company_name", _S, True, 40),
        Col("contact_name", _S, False, 30),
        Col("contact_title", _S, False, 30),
        Col("address", _S, False, 60),
        Col("city", _S, False, 15),
        Col("region", _S, False, 15),
        Col("postal_code", _S, False, 10),
        Col("country", _S, False, 15),
        Col("phone", _S, False, 24),
        Col("fax", _S, False, 24),
    ]


DIM_TIME = TableSpec(
    name="dim_time",
    columns=(
        Col("time_key", _I, True),
        Col("date", TS),
        Col("day", _S, False, 9),
        Col("day_of_week", _S, False, 1),
        Col("day_of_month", _S, False, 2),
        Col("day_of_year", _S, False, 3),
        Col("week_of_year", _S, False, 2),
        Col("month", _S, False, 9),
        Col("month_of_year", _S, False, 2),
        Col("quarter_of_year", _S, False, 9),
        Col("year", _S, False, 4),
    ),
    primary_key=("time_key",),
)

DIM_PRODUCTS = TableSpec(
    name="dim_products",
    columns=(
        Col("product_key", _L, True),
        Col("product_id", _L, True),
        Col("product_name", _S, True, 40),
        Col("quantity_per_unit", _S, False, 20),
        Col("unit_price", MONEY),
        Col("units_in_stock", T.ShortType()),
        Col("units_on_order", T.ShortType()),
        Col("reorder_level", T.ShortType()),
        Col("discontinued", T.BooleanType(), True),
        Col("category_name", _S, True, 15),
        Col("description", _S),
        Col("picture", T.BinaryType()),
    ),
    primary_key=("product_key",),
    business_key=("product_id",),
)

DIM_CUSTOMERS = TableSpec(
    name="dim_customers",
    columns=(Col("customer_key", _L, True), Col("customer_id", _S, True, 5), *_party_columns()),
    primary_key=("customer_key",),
    business_key=("customer_id",),
)

DIM_SUPPLIERS = TableSpec(
    name="dim_suppliers",
    columns=(
        Col("supplier_key", _L, True),
        Col("supplier_id", _S, True),
        *_party_columns(),
        Col("homepage", _S),
    ),
    primary_key=("supplier_key",),
    business_key=("supplier_id",),
)

FACT_ORDERS = TableSpec(
    name="fact_orders",
    columns=(
        Col("product_key", _L, True),
        Col("customer_key", _L, True),
        Col("supplier_key", _L, True),
        Col("order_date_key", _I, True),
        Col("required_date_key", _I),
        Col("shipped_date_key", _I),
        Col("order_id", _L, True),
        Col("unit_price", MONEY, True),
        Col("quantity", T.ShortType(), True),
        Col("discount", T.FloatType(), True),
        Col("total_price", MONEY, True),
        Col("shipper_company", _S, True, 40),
        Col("shipper_phone", _S, True, 40),
    ),
    primary_key=("product_key", "customer_key", "supplier_key", "order_date_key"),
    business_key=("product_key", "customer_key", "order_date_key"),
    foreign_keys=(
        ("product_key", "dim_products", "product_key"),
        ("customer_key", "dim_customers", "customer_key"),
        ("supplier_key", "dim_suppliers", "supplier_key"),
        ("order_date_key", "dim_time", "time_key"),
        ("required_date_key", "dim_time", "time_key"),
        ("shipped_date_key", "dim_time", "time_key"),
    ),
    partition_by=("order_year",),
)

QUARANTINE = TableSpec(
    name="quarantine",
    columns=(
        Col("table_name", _S, True),
        Col("source_db", _S),
        Col("row_key", _S),
        Col("reason", _S, True),
    ),
    primary_key=(),
)

REPORT_SCHEMA = _schema(("source_type", _S), ("table_name", _S), ("row_counts", _L))

STAR_TABLES: tuple[TableSpec, ...] = (DIM_TIME, DIM_PRODUCTS, DIM_CUSTOMERS, DIM_SUPPLIERS, FACT_ORDERS)
SPECS: dict[str, TableSpec] = {s.name: s for s in (*STAR_TABLES, QUARANTINE)}
