-- include: star
-- Revenue, fact rows and orders per weekday name and quarter name.
SELECT t.day, t.quarter_of_year, CAST(sum(f.total_price) AS DECIMAL(38,4)) AS revenue, count(*) AS fact_rows,
       count(DISTINCT f.order_id) AS orders
FROM fact_orders f JOIN dim_time t ON t.time_key = f.order_date_key GROUP BY 1, 2
