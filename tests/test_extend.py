"""Merging a source into a stored warehouse, and comparing builds."""

from __future__ import annotations

import os

import duckdb
import pytest
from starmart.plans.extend import add_source_to_warehouse
from starmart.plans.warehouse import STEPS, build_path, build_warehouse, published_build, read_table
from tests.sources import d, money, small_star_sources, write_sources


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    """Two sources made up for the test; the second brings a product and a customer that lines of the first had lacked."""
    tables = small_star_sources()
    product = next(r for r in tables["products"] if r["source_db"] == "oltp2")
    # The first source lists product 4 without a category and has no row for customer C0002.
    tables["products"] += [{**product, "product_id": 4, "product_name": "Sea salt"}]
    tables["customers"] += [{**tables["customers"][1], "customer_id": "c0002", "company_name": "Beta"}]
    tables["orders"] += [{**tables["orders"][0], "order_id": 14, "customer_id": "C0002 "},
                         {**tables["orders"][0], "order_id": 15, "order_date": d("2001-02-03"), "required_date": d("2001-02-04")}]
    tables["order_details"] += [{**tables["order_details"][0], "order_id": 14}, {**tables["order_details"][0], "order_id": 15, "unit_price": money(7)}]
    root = write_sources(spark, str(tmp_path_factory.mktemp("extend") / "sources"), tables)
    return root, os.path.join(os.path.dirname(root), "warehouse")


def test_merged_source_equals_a_full_build(spark, small, tmp_path):
    root, warehouse = small
    first = {r.table_name: tuple(r)[1:] for r in add_source_to_warehouse(spark, root, warehouse).collect()}
    full = str(tmp_path / "full")
    build_warehouse(spark, root, full)
    for table in (*STEPS, "quarantine"):
        assert rows(read_table(spark, warehouse, table)) == rows(read_table(spark, full, table)), table
    assert first == {"dim_products": (2, 2, 1, 4), "dim_customers": (1, 1, 1, 2), "dim_suppliers": (2, 0, 0, 2), "fact_orders": (2, 3, 1, 5)}
    # Merging the same source again changes nothing.
    again = {r.table_name: tuple(r)[1:] for r in add_source_to_warehouse(spark, root, warehouse).collect()}
    assert again == {table: (after, 0, 0, after) for table, (*_, after) in first.items()}


def test_only_years_with_new_lines_are_written(spark, small):
    _, warehouse = small
    build = published_build(spark, warehouse)
    written = {name for name in os.listdir(build_path(warehouse, build, "fact_orders")) if name.startswith("order_year=")}
    assert written == {"order_year=1996"}
