WITH marked AS (
    SELECT *, row(product_name, supplier_id, category_id, quantity_per_unit, unit_price, units_in_stock, units_on_order,
                  reorder_level, discontinued)::VARCHAR AS v
    FROM (SELECT DISTINCT * FROM src_products)),
starts AS (
    SELECT * FROM marked WINDOW w AS (PARTITION BY product_id, source_db ORDER BY extracted_at)
    QUALIFY lag(v) OVER w IS DISTINCT FROM v)
SELECT product_id, source_db, CAST(row_number() OVER w AS INT) AS version, product_name, supplier_id, category_id,
       quantity_per_unit, unit_price, units_in_stock, units_on_order, reorder_level, discontinued, extracted_at AS valid_from,
       lead(extracted_at) OVER w AS valid_to, lead(extracted_at) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY product_id, source_db ORDER BY extracted_at)
