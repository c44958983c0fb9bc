WITH marked AS (
    SELECT *, row(product_name, supplier_id, category_id, quantity_per_unit, unit_price, units_in_stock, units_on_order,
                  reorder_level, discontinued)::VARCHAR AS v
    FROM (SELECT DISTINCT * FROM src_products)),
starts AS (
    SELECT * FROM marked WINDOW w AS (PARTITION BY product_id, source_db ORDER BY extracted_at)
    QUALIFY lag(v) OVER w IS DISTINCT FROM v),
versions AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY product_id, source_db ORDER BY extracted_at) AS INT) AS version FROM starts),
headers AS (
    SELECT * FROM src_orders QUALIFY row_number() OVER (PARTITION BY source_db, order_id ORDER BY extracted_at DESC) = 1),
lines AS (
    SELECT l.*, h.order_date FROM (SELECT DISTINCT * FROM src_order_details) l JOIN headers h USING (source_db, order_id))
SELECT l.order_id, l.source_db, l.product_id, l.order_date, l.unit_price, l.quantity, l.discount, v.version,
       v.unit_price AS list_price, l.unit_price - v.unit_price AS price_difference, v.supplier_id, v.category_id
FROM lines l ASOF LEFT JOIN (
    SELECT * REPLACE (CASE WHEN version = 1 THEN TIMESTAMP '0001-01-01' ELSE extracted_at END AS extracted_at) FROM versions) v
ON l.source_db = v.source_db AND l.product_id = v.product_id AND l.order_date >= v.extracted_at
