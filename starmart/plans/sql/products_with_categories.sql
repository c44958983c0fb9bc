-- Each source's latest products with that source's category.
WITH p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY source_db, product_id ORDER BY extracted_at DESC) AS rn
    FROM src_products WHERE source_db IN ('oltp1', 'oltp2')) WHERE rn = 1
),
c AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY source_db, category_id ORDER BY category_name) AS rn
    FROM src_categories WHERE source_db IN ('oltp1', 'oltp2')) WHERE rn = 1
)
SELECT p.product_id, p.source_db, p.product_name, p.supplier_id, p.category_id, p.unit_price, p.discontinued,
       c.category_name, c.description, c.picture
FROM p JOIN c ON p.source_db = c.source_db AND p.category_id = c.category_id
