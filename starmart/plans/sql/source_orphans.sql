-- References inside one source that point at no row of that source.
WITH refs AS (
  SELECT 'product.category' AS reference, p.source_db, CAST(p.category_id AS VARCHAR) AS k FROM src_products p
  WHERE p.category_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM src_categories c WHERE c.source_db = p.source_db AND c.category_id = p.category_id)
  UNION ALL
  SELECT 'product.supplier', p.source_db, CAST(p.supplier_id AS VARCHAR) FROM src_products p
  WHERE p.supplier_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM src_suppliers s WHERE s.source_db = p.source_db AND s.supplier_id = p.supplier_id)
  UNION ALL
  SELECT 'order.customer', o.source_db, upper(rtrim(o.customer_id)) FROM src_orders o
  WHERE o.customer_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM src_customers c WHERE c.source_db = o.source_db
      AND upper(rtrim(c.customer_id)) = upper(rtrim(o.customer_id)))
  UNION ALL
  SELECT 'order.shipper', o.source_db, CAST(o.ship_via AS VARCHAR) FROM src_orders o
  WHERE o.ship_via IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM src_shippers s WHERE s.source_db = o.source_db AND s.shipper_id = o.ship_via)
  UNION ALL
  SELECT 'line.order', d.source_db, CAST(d.order_id AS VARCHAR) FROM src_order_details d
  WHERE d.order_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM src_orders o WHERE o.source_db = d.source_db AND o.order_id = d.order_id)
  UNION ALL
  SELECT 'line.product', d.source_db, CAST(d.product_id AS VARCHAR) FROM src_order_details d
  WHERE d.product_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM src_products p WHERE p.source_db = d.source_db AND p.product_id = d.product_id)
)
SELECT reference, source_db, k AS missing_key, count(*) AS row_count FROM refs GROUP BY 1, 2, 3
