-- Distinct order lines with their own source's latest order header.
WITH o AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY source_db, order_id ORDER BY extracted_at DESC) AS rn
    FROM src_orders) WHERE rn = 1
)
SELECT l.order_id, l.source_db, l.product_id, l.unit_price, l.quantity, l.discount,
       upper(rtrim(o.customer_id)) AS customer_id, o.order_date, o.required_date, o.shipped_date, o.ship_via
FROM (SELECT DISTINCT * FROM src_order_details) l JOIN o ON l.source_db = o.source_db AND l.order_id = o.order_id
