-- include: star
-- Orders, fact rows and quantity per shipper name and month.
SELECT shipper_company, CAST(order_date_key // 10000 AS INTEGER) AS year,
       CAST((order_date_key // 100) % 100 AS INTEGER) AS month_of_year, count(DISTINCT order_id) AS orders,
       count(*) AS fact_rows, CAST(sum(quantity) AS BIGINT) AS quantity
FROM fact_orders GROUP BY 1, 2, 3
