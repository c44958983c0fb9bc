-- Days to ship per source and shipper, over each order's latest header.
WITH o AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY source_db, order_id ORDER BY extracted_at DESC) rn
  FROM src_orders) WHERE rn = 1 AND order_date IS NOT NULL AND shipped_date IS NOT NULL
)
SELECT source_db, ship_via, count(*) AS orders,
       CAST(avg(CAST(shipped_date AS DATE) - CAST(order_date AS DATE)) AS DOUBLE) AS avg_lag_days,
       CAST(max(CAST(shipped_date AS DATE) - CAST(order_date AS DATE)) AS INTEGER) AS max_lag_days,
       count(*) FILTER (WHERE required_date IS NOT NULL AND shipped_date > required_date) AS late_orders
FROM o GROUP BY 1, 2
