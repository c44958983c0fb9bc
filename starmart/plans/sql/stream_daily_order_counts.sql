-- Lines per source and order day over the latest headers, lines over 30 days late excluded.
WITH h AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY source_db, order_id ORDER BY extracted_at DESC) AS rn FROM src_orders
  ) WHERE rn = 1 AND order_date IS NOT NULL
),
j AS (
  SELECT l.source_db, CAST(h.order_date AS DATE) AS order_day, l.quantity,
         l.extracted_at > CAST(CAST(h.order_date AS DATE) AS TIMESTAMP) + INTERVAL 31 DAY AS late
  FROM (SELECT DISTINCT * FROM src_order_details) l JOIN h ON h.source_db = l.source_db AND h.order_id = l.order_id
)
SELECT source_db, order_day, count(*) FILTER (WHERE NOT late) AS lines,
       CAST(sum(quantity) FILTER (WHERE NOT late) AS BIGINT) AS quantity, count(*) FILTER (WHERE late) AS late_lines
FROM j GROUP BY 1, 2 HAVING count(*) FILTER (WHERE NOT late) > 0
