"""Library queries that have reference SQL, by name."""

from starmart.plans import analytics, audits, dims, facts, warehouse
from starmart.streaming import orders

QUERIES = {
    **{n: getattr(dims, n) for n in ("load_dim_products", "load_dim_customers", "load_dim_suppliers",
                                     "insert_only_dim_customers", "incremental_dim_customers")},
    **{n: getattr(facts, n) for n in ("load_fact_orders", "fact_orders_with_shipped_date", "fact_net_totals",
                                      "stage_fact_rows")},
    "build_warehouse": warehouse.build_warehouse,
    **{n: getattr(audits, n) for n in (
        "all_customer_codes", "customer_key_variants", "match_split_customers", "dedupe_latest_extract",
        "products_with_categories", "order_lines_with_headers", "orders_without_lines", "source_key_repeats",
        "source_orphans", "source_overlap_report", "required_null_counts", "domain_violations",
        "attribute_conflicts", "price_drift", "product_extract_changes", "order_extract_latency",
        "order_fulfilment_lag", "ingest_source_extracts", "update_where")},
    **{n: getattr(analytics, n) for n in (
        "monthly_revenue_by_category", "weekday_sales_profile", "top_customers_by_revenue", "supplier_revenue_share",
        "shipper_monthly_volume", "customer_order_history", "product_rank_in_category", "year_over_year_revenue",
        "running_revenue_by_customer", "revenue_by_country", "discount_impact_by_year", "fact_source_lineage",
        "fact_merge_key_collisions", "revenue_reconciliation", "fact_drop_audit", "star_constraint_check")},
    **{n: getattr(orders, n) for n in ("stream_fact_load", "stream_daily_order_counts", "stream_order_header_join")},
}
