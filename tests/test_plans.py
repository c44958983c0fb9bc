"""Physical plans: no cartesian or nested-loop joins, no Python evaluation, no window without
partitioning, and filters and column pruning reaching the Parquet scan."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from starmart.plans import analytics, audits, dims, facts, learn
from starmart.sources.extracts import read_source



def fact_table(spark, root):
    return facts.fact_orders_load(spark, root, facts.build_dimensions(spark, root)).table


PLANNED = {
    "fact_orders_load": fact_table,
    "dim_customers_load": lambda spark, root: dims.dim_customers_load(spark, root).table,
    "monthly_revenue_by_category": analytics.monthly_revenue_by_category,
    "top_customers_by_revenue": analytics.top_customers_by_revenue,
    "product_rank_in_category": analytics.product_rank_in_category,
    "running_revenue_by_customer": analytics.running_revenue_by_customer,
    "fact_drop_audit": analytics.fact_drop_audit,
    "supplier_revenue_share": analytics.supplier_revenue_share,
    "year_over_year_revenue": analytics.year_over_year_revenue,
    "source_orphans": audits.source_orphans,
    "customer_key_variants": audits.customer_key_variants,
    "forecast_daily_quantity": learn.forecast_daily_quantity,
    "impute_missing_category": learn.impute_missing_category,
    "anomalous_order_lines": learn.anomalous_order_lines,
}

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df, mode: str = "simple") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(PLANNED))
def test_plan_shape(spark, sf0001, name):
    text = _plan(PLANNED[name](spark, sf0001))
    for node in FORBIDDEN:
        assert node not in text, f"{name} plans {node}"
    for line in text.splitlines():
        if "Window [" in line:
            assert not re.search(r"\], \[\], \[", line), f"{name} has a window without partitioning: {line}"


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    df = read_source(spark, sf0001, "order_details").select("order_id", "quantity")
    text = _plan(df, "formatted")
    assert "PushedFilters: [In(source_db, [oltp1,oltp2])" in text
    assert re.search(r"ReadSchema: struct<order_id:bigint,source_db:string,quantity:int>", text)


def test_calendar_is_broadcast_in_the_fact_load(spark, sf0001):
    text = _plan(fact_table(spark, sf0001))
    assert text.count("BroadcastHashJoin") >= 2
    assert os.path.isdir(sf0001)
