-- include: star
-- Raw row counts per source and table beside the loaded warehouse table counts.
, srcs AS (SELECT * FROM (VALUES ('oltp1'), ('oltp2')) v(s)),
raw AS (
  SELECT source_db, 'products' AS t, count(*) AS n FROM src_products GROUP BY 1
  UNION ALL SELECT source_db, 'customers', count(*) FROM src_customers GROUP BY 1
  UNION ALL SELECT source_db, 'suppliers', count(*) FROM src_suppliers GROUP BY 1
  UNION ALL SELECT source_db, 'order_details', count(*) FROM src_order_details GROUP BY 1
),
tabs AS (SELECT * FROM (VALUES ('products'), ('customers'), ('suppliers'), ('order_details')) v(t))
SELECT 'OLTP' AS source_type, srcs.s || '.' || tabs.t AS table_name, CAST(coalesce(raw.n, 0) AS BIGINT) AS row_counts
FROM srcs CROSS JOIN tabs LEFT JOIN raw ON raw.source_db = srcs.s AND raw.t = tabs.t
UNION ALL SELECT 'OLAP', 'warehouse.dim_products', count(*) FROM dim_products
UNION ALL SELECT 'OLAP', 'warehouse.dim_customers', count(*) FROM dim_customers
UNION ALL SELECT 'OLAP', 'warehouse.dim_suppliers', count(*) FROM dim_suppliers
UNION ALL SELECT 'OLAP', 'warehouse.fact_orders', count(*) FROM fact_orders
