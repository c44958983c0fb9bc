-- include: star
-- Per customer: first and last order day, orders, fact rows and revenue.
SELECT f.customer_key, c.customer_id, min(f.order_date_key) AS first_order_date_key,
       max(f.order_date_key) AS last_order_date_key, count(DISTINCT f.order_id) AS orders, count(*) AS fact_rows,
       CAST(sum(f.total_price) AS DECIMAL(38,4)) AS revenue
FROM fact_orders f JOIN dim_customers c ON c.customer_key = f.customer_key GROUP BY 1, 2
