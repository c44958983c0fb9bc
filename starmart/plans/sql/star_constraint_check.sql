-- include: star
-- A correct load breaks no key, reference, not-null or width rule: no rows.
SELECT 'fact_orders' AS table_name, 'foreign_key' AS check_name, 'product_key' AS column_name,
       CAST(product_key AS VARCHAR) AS row_key
FROM fact_orders WHERE product_key NOT IN (SELECT product_key FROM dim_products)
