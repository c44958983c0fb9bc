-- The latest extract of each product per source.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id, source_db ORDER BY extracted_at DESC) AS rn FROM src_products
) WHERE rn = 1
