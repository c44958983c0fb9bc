-- include: star
-- Daily revenue per customer with its running total.
, d AS (SELECT customer_key, order_date_key, CAST(sum(total_price) AS DECIMAL(38,4)) AS day_revenue
        FROM fact_orders GROUP BY 1, 2)
SELECT customer_key, order_date_key, day_revenue,
       CAST(sum(day_revenue) OVER (PARTITION BY customer_key ORDER BY order_date_key) AS DECIMAL(38,4)) AS cumulative_revenue
FROM d
