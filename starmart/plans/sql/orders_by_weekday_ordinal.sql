WITH days AS (
    SELECT CAST(d AS DATE) AS d, dayname(d) AS weekday, year(d) AS y, month(d) AS m
    FROM range(DATE '1970-12-29', DATE '2050-01-01', INTERVAL 1 DAY) t(d)),
calendar AS (
    SELECT *, row_number() OVER (PARTITION BY y, m, weekday ORDER BY d) AS in_month,
           row_number() OVER (PARTITION BY y, quarter(d), weekday ORDER BY d) AS in_quarter,
           row_number() OVER (PARTITION BY y, weekday ORDER BY d) AS in_year FROM days),
latest AS (
    SELECT DISTINCT source_db, order_id, CAST(order_date AS DATE) AS d
    FROM (SELECT *, rank() OVER (PARTITION BY source_db, order_id ORDER BY extracted_at DESC) AS r FROM src_orders)
    WHERE r = 1),
per_day AS (SELECT source_db, d, count(*) AS orders FROM latest GROUP BY ALL)
SELECT p.source_db, p.d AS order_day, c.weekday, CAST(c.in_month AS INT) AS in_month, CAST(c.in_quarter AS INT) AS in_quarter,
       CAST(c.in_year AS INT) AS in_year, p.orders,
       CASE WHEN b.d IS NOT NULL THEN coalesce(q.orders, 0) END AS orders_year_before
FROM per_day p JOIN calendar c ON c.d = p.d
LEFT JOIN calendar b ON b.y = c.y - 1 AND b.m = c.m AND b.weekday = c.weekday AND b.in_month = c.in_month
LEFT JOIN per_day q ON q.source_db = p.source_db AND q.d = b.d
