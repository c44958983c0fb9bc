-- Order headers with no line in their own source.
SELECT order_id, source_db, count(*) AS header_rows FROM src_orders o
WHERE NOT EXISTS (SELECT 1 FROM src_order_details d WHERE d.order_id = o.order_id AND d.source_db = o.source_db)
GROUP BY 1, 2
