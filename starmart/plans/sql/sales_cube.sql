-- include: star
SELECT CAST(f.order_date_key // 10000 AS INT) AS order_year, p.category_name, c.country,
       grouping(f.order_date_key // 10000) = 1 AS all_years, grouping(p.category_name) = 1 AS all_categories,
       grouping(c.country) = 1 AS all_countries, count(*) AS fact_rows, count(DISTINCT f.customer_key) AS customers,
       CAST(sum(f.quantity) AS BIGINT) AS quantity, CAST(sum(f.total_price) AS DECIMAL(38,4)) AS revenue
FROM fact_orders f JOIN dim_products p USING (product_key) JOIN dim_customers c USING (customer_key)
GROUP BY CUBE (f.order_date_key // 10000, p.category_name, c.country)
