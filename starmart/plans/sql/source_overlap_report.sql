-- Per entity, keys only in oltp1, only in oltp2, or in both.
WITH k AS (
  SELECT 'products' AS entity, CAST(product_id AS VARCHAR) AS key, source_db FROM src_products
  UNION ALL SELECT 'customers', upper(rtrim(customer_id)), source_db FROM src_customers
  UNION ALL SELECT 'suppliers', CAST(supplier_id AS VARCHAR), source_db FROM src_suppliers
  UNION ALL SELECT 'orders', CAST(order_id AS VARCHAR), source_db FROM src_orders
  UNION ALL SELECT 'categories', CAST(category_id AS VARCHAR), source_db FROM src_categories
  UNION ALL SELECT 'shippers', CAST(shipper_id AS VARCHAR), source_db FROM src_shippers
),
f AS (
  SELECT entity, key, bool_or(source_db = 'oltp1') AS a, bool_or(source_db = 'oltp2') AS b
  FROM k WHERE key IS NOT NULL AND source_db IN ('oltp1', 'oltp2') GROUP BY 1, 2
)
SELECT entity, CAST(count(*) FILTER (WHERE a AND NOT b) AS BIGINT) AS only_oltp1,
       CAST(count(*) FILTER (WHERE b AND NOT a) AS BIGINT) AS only_oltp2,
       CAST(count(*) FILTER (WHERE a AND b) AS BIGINT) AS in_both
FROM f GROUP BY 1
