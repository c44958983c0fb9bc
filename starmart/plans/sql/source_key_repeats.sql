-- Business keys with more than one distinct row within a source.
WITH k AS (
  SELECT 'src_products' AS table_name, source_db, CAST(product_id AS VARCHAR) AS business_key, count(*) AS row_count,
         count(DISTINCT (product_id, product_name, supplier_id, category_id, quantity_per_unit, unit_price,
                         units_in_stock, units_on_order, reorder_level, discontinued, extracted_at)) AS distinct_rows
  FROM src_products GROUP BY 1, 2, 3
  UNION ALL
  SELECT 'src_customers', source_db, upper(rtrim(customer_id)), count(*),
         count(DISTINCT (customer_id, company_name, contact_name, contact_title, address, city, region, postal_code,
                         country, phone, fax, extracted_at))
  FROM src_customers GROUP BY 1, 2, 3
  UNION ALL
  SELECT 'src_suppliers', source_db, CAST(supplier_id AS VARCHAR), count(*),
         count(DISTINCT (supplier_id, company_name, contact_name, contact_title, address, city, region, postal_code,
                         country, phone, fax, homepage, extracted_at))
  FROM src_suppliers GROUP BY 1, 2, 3
  UNION ALL
  SELECT 'src_orders', source_db, CAST(order_id AS VARCHAR), count(*),
         count(DISTINCT (order_id, customer_id, order_date, required_date, shipped_date, ship_via, extracted_at))
  FROM src_orders GROUP BY 1, 2, 3
  UNION ALL
  SELECT 'src_categories', source_db, CAST(category_id AS VARCHAR), count(*),
         count(DISTINCT (category_id, category_name, description, picture))
  FROM src_categories GROUP BY 1, 2, 3
  UNION ALL
  SELECT 'src_shippers', source_db, CAST(shipper_id AS VARCHAR), count(*),
         count(DISTINCT (shipper_id, company_name, phone))
  FROM src_shippers GROUP BY 1, 2, 3
)
SELECT table_name, source_db, business_key, CAST(row_count AS BIGINT) AS row_count,
       CAST(distinct_rows AS BIGINT) AS distinct_rows
FROM k WHERE distinct_rows >= 2
