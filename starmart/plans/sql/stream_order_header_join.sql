-- Distinct lines paired with every header of their order extracted within 120 days.
SELECT l.order_id, l.source_db, l.product_id, l.unit_price, l.quantity, l.discount, l.extracted_at AS line_extracted_at,
       h.customer_id, h.order_date, h.required_date, h.ship_via, h.extracted_at AS header_extracted_at
FROM (SELECT DISTINCT * FROM src_order_details) l
JOIN src_orders h ON h.source_db = l.source_db AND h.order_id = l.order_id
  AND h.extracted_at BETWEEN l.extracted_at - INTERVAL 120 DAY AND l.extracted_at + INTERVAL 120 DAY
