-- include: star
-- Revenue, customers and orders per customer country.
SELECT c.country, count(DISTINCT f.customer_key) AS customers, count(DISTINCT f.order_id) AS orders,
       CAST(sum(f.total_price) AS DECIMAL(38,4)) AS revenue
FROM fact_orders f JOIN dim_customers c ON c.customer_key = f.customer_key GROUP BY 1
