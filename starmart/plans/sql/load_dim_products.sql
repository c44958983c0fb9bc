-- Consolidated product dimension: latest extract per source, flattened with the same
-- source's category, rows that do not fit quarantined, oltp2 wins only product_name.
WITH p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY source_db, product_id ORDER BY extracted_at DESC) AS rn
    FROM src_products WHERE source_db IN ('oltp1', 'oltp2')
  ) WHERE rn = 1
),
c AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY source_db, category_id ORDER BY category_name) AS rn
    FROM src_categories WHERE source_db IN ('oltp1', 'oltp2')
  ) WHERE rn = 1
),
f AS (
  SELECT p.product_id, CASE p.source_db WHEN 'oltp1' THEN 1 ELSE 2 END AS rnk,
         p.product_name, p.quantity_per_unit, p.unit_price, p.units_in_stock, p.units_on_order,
         p.reorder_level, p.discontinued, c.category_name, c.description, c.picture
  FROM p JOIN c ON p.source_db = c.source_db AND p.category_id = c.category_id
  WHERE length(rtrim(p.product_name)) <= 40
    AND coalesce(length(rtrim(p.quantity_per_unit)), 0) <= 20
    AND length(rtrim(c.category_name)) <= 15
    AND coalesce(p.units_in_stock BETWEEN -32768 AND 32767, true)
    AND coalesce(p.units_on_order BETWEEN -32768 AND 32767, true)
    AND coalesce(p.reorder_level BETWEEN -32768 AND 32767, true)
    AND p.discontinued IS NOT NULL
),
a AS (SELECT * FROM f WHERE rnk = 1),
b AS (SELECT * FROM f WHERE rnk = 2),
m AS (
  SELECT coalesce(a.product_id, b.product_id) AS product_id,
         CASE WHEN a.product_id IS NOT NULL THEN 1 ELSE 2 END AS first_rank,
         CASE WHEN b.product_id IS NOT NULL THEN b.product_name ELSE a.product_name END AS product_name,
         CASE WHEN a.product_id IS NOT NULL THEN a.quantity_per_unit ELSE b.quantity_per_unit END AS quantity_per_unit,
         CASE WHEN a.product_id IS NOT NULL THEN a.unit_price ELSE b.unit_price END AS unit_price,
         CASE WHEN a.product_id IS NOT NULL THEN a.units_in_stock ELSE b.units_in_stock END AS units_in_stock,
         CASE WHEN a.product_id IS NOT NULL THEN a.units_on_order ELSE b.units_on_order END AS units_on_order,
         CASE WHEN a.product_id IS NOT NULL THEN a.reorder_level ELSE b.reorder_level END AS reorder_level,
         CASE WHEN a.product_id IS NOT NULL THEN a.discontinued ELSE b.discontinued END AS discontinued,
         CASE WHEN a.product_id IS NOT NULL THEN a.category_name ELSE b.category_name END AS category_name,
         CASE WHEN a.product_id IS NOT NULL THEN a.description ELSE b.description END AS description,
         CASE WHEN a.product_id IS NOT NULL THEN a.picture ELSE b.picture END AS picture
  FROM a FULL OUTER JOIN b ON a.product_id = b.product_id
)
SELECT CAST(row_number() OVER (ORDER BY first_rank, product_id) AS BIGINT) AS product_key,
       product_id, product_name, quantity_per_unit, unit_price,
       CAST(units_in_stock AS SMALLINT) AS units_in_stock, CAST(units_on_order AS SMALLINT) AS units_on_order,
       CAST(reorder_level AS SMALLINT) AS reorder_level, discontinued, category_name, description, picture
FROM m
