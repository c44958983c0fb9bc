-- Line prices against the source's current list price.
WITH p AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY source_db, product_id ORDER BY extracted_at DESC) rn
  FROM src_products) WHERE rn = 1
)
SELECT l.source_db, l.product_id, count(*) AS lines,
       count(*) FILTER (WHERE l.unit_price < p.unit_price) AS below_list,
       count(*) FILTER (WHERE l.unit_price > p.unit_price) AS above_list,
       min(l.unit_price) AS min_unit_price, max(l.unit_price) AS max_unit_price
FROM (SELECT DISTINCT * FROM src_order_details) l JOIN p ON p.source_db = l.source_db AND p.product_id = l.product_id
GROUP BY 1, 2
