-- Delay from order date to extract, per source and order month.
WITH d AS (
  SELECT source_db, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
         epoch_us(extracted_at) - epoch_us(order_date) AS us
  FROM src_orders WHERE order_date IS NOT NULL
)
SELECT source_db, order_month, count(*) AS rows,
       count(*) FILTER (WHERE us >= 0 AND us <= 86400000000) AS within_1_day,
       count(*) FILTER (WHERE us > 86400000000 AND us <= 30 * 86400000000) AS within_30_days,
       count(*) FILTER (WHERE us > 30 * 86400000000) AS later,
       count(*) FILTER (WHERE us < 0) AS negative,
       CAST(floor(max(us) / 86400000000) AS INTEGER) AS max_delay_days
FROM d GROUP BY 1, 2
