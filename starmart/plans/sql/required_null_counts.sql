-- Nulls per source in columns feeding required warehouse columns.
SELECT 'src_products' AS table_name, c AS column_name, source_db, CAST(n AS BIGINT) AS null_rows FROM (
  SELECT source_db, count(*) FILTER (WHERE product_id IS NULL) AS product_id,
         count(*) FILTER (WHERE product_name IS NULL) AS product_name,
         count(*) FILTER (WHERE discontinued IS NULL) AS discontinued FROM src_products GROUP BY 1
) UNPIVOT (n FOR c IN (product_id, product_name, discontinued))
UNION ALL
SELECT 'src_categories', c, source_db, n FROM (
  SELECT source_db, count(*) FILTER (WHERE category_name IS NULL) AS category_name FROM src_categories GROUP BY 1
) UNPIVOT (n FOR c IN (category_name))
UNION ALL
SELECT 'src_customers', c, source_db, n FROM (
  SELECT source_db, count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
         count(*) FILTER (WHERE company_name IS NULL) AS company_name FROM src_customers GROUP BY 1
) UNPIVOT (n FOR c IN (customer_id, company_name))
UNION ALL
SELECT 'src_suppliers', c, source_db, n FROM (
  SELECT source_db, count(*) FILTER (WHERE supplier_id IS NULL) AS supplier_id,
         count(*) FILTER (WHERE company_name IS NULL) AS company_name FROM src_suppliers GROUP BY 1
) UNPIVOT (n FOR c IN (supplier_id, company_name))
UNION ALL
SELECT 'src_shippers', c, source_db, n FROM (
  SELECT source_db, count(*) FILTER (WHERE company_name IS NULL) AS company_name,
         count(*) FILTER (WHERE phone IS NULL) AS phone FROM src_shippers GROUP BY 1
) UNPIVOT (n FOR c IN (company_name, phone))
UNION ALL
SELECT 'src_orders', c, source_db, n FROM (
  SELECT source_db, count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
         count(*) FILTER (WHERE order_date IS NULL) AS order_date,
         count(*) FILTER (WHERE ship_via IS NULL) AS ship_via FROM src_orders GROUP BY 1
) UNPIVOT (n FOR c IN (customer_id, order_date, ship_via))
UNION ALL
SELECT 'src_order_details', c, source_db, n FROM (
  SELECT source_db, count(*) FILTER (WHERE order_id IS NULL) AS order_id,
         count(*) FILTER (WHERE product_id IS NULL) AS product_id,
         count(*) FILTER (WHERE unit_price IS NULL) AS unit_price,
         count(*) FILTER (WHERE quantity IS NULL) AS quantity,
         count(*) FILTER (WHERE discount IS NULL) AS discount FROM src_order_details GROUP BY 1
) UNPIVOT (n FOR c IN (order_id, product_id, unit_price, quantity, discount))
