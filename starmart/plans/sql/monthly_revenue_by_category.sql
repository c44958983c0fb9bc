-- include: star
-- Revenue, quantity and fact rows per calendar month and category.
SELECT CAST(t.year AS INTEGER) AS year, CAST(t.month_of_year AS INTEGER) AS month_of_year, p.category_name,
       CAST(sum(f.total_price) AS DECIMAL(38,4)) AS revenue, CAST(sum(f.quantity) AS BIGINT) AS quantity,
       count(*) AS fact_rows
FROM fact_orders f JOIN dim_products p ON p.product_key = f.product_key JOIN dim_time t ON t.time_key = f.order_date_key
GROUP BY 1, 2, 3
