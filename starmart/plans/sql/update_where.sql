-- Discontinued products: on-order units received into stock, reordering stopped.
WITH p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY source_db, product_id ORDER BY extracted_at DESC) AS rn FROM src_products
  ) WHERE rn = 1
)
SELECT product_id, source_db, product_name, supplier_id, category_id, quantity_per_unit, unit_price,
       CASE WHEN discontinued THEN units_in_stock + units_on_order ELSE units_in_stock END AS units_in_stock,
       CASE WHEN discontinued THEN 0 ELSE units_on_order END AS units_on_order,
       CASE WHEN discontinued THEN 0 ELSE reorder_level END AS reorder_level,
       discontinued, extracted_at
FROM p
