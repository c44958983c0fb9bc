-- Rows read, landed, repeated and rejected per extract table and source.
SELECT 'src_categories' AS table_name, source_db, CAST(count(*) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM src_categories x WHERE x.source_db IS NOT DISTINCT FROM s.source_db AND NOT (category_id IS NULL OR source_db IS NULL OR category_name IS NULL))) AS BIGINT) AS rows_landed,
       CAST(count(*) FILTER (WHERE NOT (category_id IS NULL OR source_db IS NULL OR category_name IS NULL)) - (SELECT count(*) FROM (SELECT DISTINCT * FROM src_categories x WHERE x.source_db IS NOT DISTINCT FROM s.source_db AND NOT (category_id IS NULL OR source_db IS NULL OR category_name IS NULL))) AS BIGINT) AS rows_repeated,
       CAST(count(*) FILTER (WHERE category_id IS NULL OR source_db IS NULL OR category_name IS NULL) AS BIGINT) AS rows_rejected
FROM src_categories s GROUP BY source_db
UNION ALL
SELECT 'src_shippers' AS table_name, source_db, CAST(count(*) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM src_shippers x WHERE x.source_db IS NOT DISTINCT FROM s.source_db AND NOT (shipper_id IS NULL OR source_db IS NULL OR company_name IS NULL))) AS BIGINT) AS rows_landed,
       CAST(count(*) FILTER (WHERE NOT (shipper_id IS NULL OR source_db IS NULL OR company_name IS NULL)) - (SELECT count(*) FROM (SELECT DISTINCT * FROM src_shippers x WHERE x.source_db IS NOT DISTINCT FROM s.source_db AND NOT (shipper_id IS NULL OR source_db IS NULL OR company_name IS NULL))) AS BIGINT) AS rows_repeated,
       CAST(count(*) FILTER (WHERE shipper_id IS NULL OR source_db IS NULL OR company_name IS NULL) AS BIGINT) AS rows_rejected
FROM src_shippers s GROUP BY source_db
UNION ALL
SELECT 'src_suppliers' AS table_name, source_db, CAST(count(*) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM src_suppliers x WHERE x.source_db IS NOT DISTINCT FROM s.source_db AND NOT (supplier_id IS NULL OR source_db IS NULL OR company_name IS NULL))) AS BIGINT) AS rows_landed,
       CAST(count(*) FILTER (WHERE NOT (supplier_id IS NULL OR source_db IS NULL OR company_name IS NULL)) - (SELECT count(*) FROM (SELECT DISTINCT * FROM src_suppliers x WHERE x.source_db IS NOT DISTINCT FROM s.source_db AND NOT (supplier_id IS NULL OR source_db IS NULL OR company_name IS NULL))) AS BIGINT) AS rows_repeated,
       CAST(count(*) FILTER (WHERE supplier_id IS NULL OR source_db IS NULL OR company_name IS NULL) AS BIGINT) AS rows_rejected
FROM src_suppliers s GROUP BY source_db
UNION ALL
SELECT 'src_customers' AS table_name, source_db, CAST(count(*) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM src_customers x WHERE x.source_db IS NOT DISTINCT FROM s.source_db AND NOT (customer_id IS NULL OR source_db IS NULL OR company_name IS NULL))) AS BIGINT) AS rows_landed,
       CAST(count(*) FILTER (WHERE NOT (customer_id IS NULL OR source_db IS NULL OR company_name IS NULL)) - (SELECT count(*) FROM (SELECT DISTINCT * FROM src_customers x WHERE x.source_db IS NOT DISTINCT FROM s.source_db AND NOT (customer_id IS NULL OR source_db IS NULL OR company_name IS NULL))) AS BIGINT) AS rows_repeated,
       CAST(count(*) FILTER (WHERE customer_id IS NULL OR source_db IS NULL OR company_name IS NULL) AS BIGINT) AS rows_rejected
FROM src_customers s GROUP BY source_db
UNION ALL
SELECT 'src_products' AS table_name, source_db, CAST(count(*) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM src_products x WHERE x.source_db IS NOT DISTINCT FROM s.source_db AND NOT (product_id IS NULL OR source_db IS NULL OR product_name IS NULL OR discontinued IS NULL))) AS BIGINT) AS rows_landed,
       CAST(count(*) FILTER (WHERE NOT (product_id IS NULL OR source_db IS NULL OR product_name IS NULL OR discontinued IS NULL)) - (SELECT count(*) FROM (SELECT DISTINCT * FROM src_products x WHERE x.source_db IS NOT DISTINCT FROM s.source_db AND NOT (product_id IS NULL OR source_db IS NULL OR product_name IS NULL OR discontinued IS NULL))) AS BIGINT) AS rows_repeated,
       CAST(count(*) FILTER (WHERE product_id IS NULL OR source_db IS NULL OR product_name IS NULL OR discontinued IS NULL) AS BIGINT) AS rows_rejected
FROM src_products s GROUP BY source_db
UNION ALL
SELECT 'src_orders' AS table_name, source_db, CAST(count(*) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM src_orders x WHERE x.source_db IS NOT DISTINCT FROM s.source_db AND NOT (order_id IS NULL OR source_db IS NULL))) AS BIGINT) AS rows_landed,
       CAST(count(*) FILTER (WHERE NOT (order_id IS NULL OR source_db IS NULL)) - (SELECT count(*) FROM (SELECT DISTINCT * FROM src_orders x WHERE x.source_db IS NOT DISTINCT FROM s.source_db AND NOT (order_id IS NULL OR source_db IS NULL))) AS BIGINT) AS rows_repeated,
       CAST(count(*) FILTER (WHERE order_id IS NULL OR source_db IS NULL) AS BIGINT) AS rows_rejected
FROM src_orders s GROUP BY source_db
UNION ALL
SELECT 'src_order_details' AS table_name, source_db, CAST(count(*) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM src_order_details x WHERE x.source_db IS NOT DISTINCT FROM s.source_db AND NOT (order_id IS NULL OR product_id IS NULL OR source_db IS NULL OR unit_price IS NULL OR quantity IS NULL OR discount IS NULL))) AS BIGINT) AS rows_landed,
       CAST(count(*) FILTER (WHERE NOT (order_id IS NULL OR product_id IS NULL OR source_db IS NULL OR unit_price IS NULL OR quantity IS NULL OR discount IS NULL)) - (SELECT count(*) FROM (SELECT DISTINCT * FROM src_order_details x WHERE x.source_db IS NOT DISTINCT FROM s.source_db AND NOT (order_id IS NULL OR product_id IS NULL OR source_db IS NULL OR unit_price IS NULL OR quantity IS NULL OR discount IS NULL))) AS BIGINT) AS rows_repeated,
       CAST(count(*) FILTER (WHERE order_id IS NULL OR product_id IS NULL OR source_db IS NULL OR unit_price IS NULL OR quantity IS NULL OR discount IS NULL) AS BIGINT) AS rows_rejected
FROM src_order_details s GROUP BY source_db
